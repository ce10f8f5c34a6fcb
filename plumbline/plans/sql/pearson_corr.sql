-- Every numeric field's correlation with the price, ranked by strength.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
cells AS (
    SELECT sale, price, field, value
    FROM (SELECT id AS sale, sale_price AS price, CAST(COLUMNS(*) AS VARCHAR) FROM priced)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (sale, price))))
),
pairs AS (SELECT field, TRY_CAST(value AS DOUBLE) AS x, price FROM cells WHERE isfinite(x)),
correlations AS (
    SELECT field, count(x) AS n_pairs,
        CASE WHEN min(x) < max(x) AND min(price) < max(price) THEN corr(x, price) END AS r
    FROM codebook LEFT JOIN pairs USING (field)
    WHERE kind = 'numeric'
    GROUP BY field
)
SELECT *,
    CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, field) AS INTEGER) AS strength_rank
FROM correlations
