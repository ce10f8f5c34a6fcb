-- The bias-corrected skewness of the price and of every numeric field.
WITH cells AS (
    SELECT sale, price, field, value
    FROM (SELECT id AS sale, sale_price AS price, CAST(COLUMNS(*) AS VARCHAR) FROM home_sales)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (sale, price))))
),
numbers AS (
    SELECT field, CASE WHEN isfinite(TRY_CAST(value AS DOUBLE)) THEN CAST(value AS DOUBLE) END AS x
    FROM cells
    WHERE field = 'sale_price' OR field IN (SELECT field FROM codebook WHERE kind = 'numeric')
),
centred AS (SELECT field, x - avg(x) OVER (PARTITION BY field) AS x FROM numbers)
SELECT field, count(x) AS n_values,
    CASE WHEN count(x) < 3 THEN NULL
        WHEN min(x) = max(x) THEN 0
        ELSE skewness(x) END AS skewness
FROM centred
GROUP BY field
