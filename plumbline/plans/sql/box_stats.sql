-- The box plot of price, in thousands, for each level of the model categories.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
levels AS (
    SELECT id, sale_price, field, coalesce(value, 'Missing') AS level_name
    FROM priced UNPIVOT INCLUDE NULLS (
        value FOR field IN (neighborhood, ms_zoning, kitchen_qual, exter_qual))
),
boxes AS (
    SELECT field, level_name,
        quantile_cont(sale_price, 0.25) AS q1,
        median(sale_price) AS q2,
        quantile_cont(sale_price, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence,
        q3 + 1.5 * (q3 - q1) AS high_fence
    FROM levels
    GROUP BY field, level_name
)
SELECT field, level_name, count(*) AS n_rows,
    q1 / 1000 AS q1_k, q2 / 1000 AS median_k, q3 / 1000 AS q3_k,
    least(min(sale_price) FILTER (sale_price >= low_fence), q1) / 1000 AS whisker_low_k,
    greatest(max(sale_price) FILTER (sale_price <= high_fence), q3) / 1000 AS whisker_high_k,
    count(*) FILTER (sale_price NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM levels JOIN boxes USING (field, level_name)
GROUP BY field, level_name, q1, q2, q3
