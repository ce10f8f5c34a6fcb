-- The sales whose price lies beyond the fences of one of their levels.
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
SELECT field, id, level_name, sale_price,
    CASE WHEN sale_price < low_fence THEN 'low' ELSE 'high' END AS side
FROM levels JOIN boxes USING (field, level_name)
WHERE sale_price NOT BETWEEN low_fence AND high_fence
