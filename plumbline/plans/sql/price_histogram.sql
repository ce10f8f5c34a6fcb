-- Prices in 50 equal-width bins, in thousands, with their mean and median.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
span AS (
    SELECT CASE WHEN min(sale_price) = max(sale_price) THEN 500 ELSE 0 END AS margin,
        min(sale_price) - margin AS lo,
        max(sale_price) + margin AS hi,
        avg(sale_price) / 1000 AS mean_k,
        median(sale_price) / 1000 AS median_k
    FROM priced
    HAVING count(*) > 0
),
counts AS (
    SELECT least(floor(50 * (sale_price - lo) / (hi - lo)), 49) AS filled, count(*) AS n
    FROM priced, span
    GROUP BY filled
)
SELECT CAST(bin AS INTEGER) AS bin,
    (lo + bin * (hi - lo) / 50) / 1000 AS low_k,
    (lo + (bin + 1) * (hi - lo) / 50) / 1000 AS high_k,
    coalesce(n, 0) AS n_rows, mean_k, median_k
FROM (SELECT *, unnest(range(50)) AS bin FROM span) LEFT JOIN counts ON filled = bin
