-- The levels of every categorical field, ranked by their median price.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
cells AS (
    SELECT sale, price, field, value
    FROM (SELECT id AS sale, sale_price AS price, CAST(COLUMNS(*) AS VARCHAR) FROM priced)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (sale, price))))
),
medians AS (
    SELECT field, coalesce(value, 'Missing') AS level_name,
        count(*) AS n_rows, median(price) AS median_price
    FROM cells JOIN codebook USING (field)
    WHERE kind = 'categorical'
    GROUP BY ALL
)
SELECT *,
    CAST(row_number() OVER (PARTITION BY field ORDER BY median_price, level_name) AS INTEGER)
        AS price_rank
FROM medians
