-- The sales of one neighborhood, and those without a kitchen grade.
WITH sales AS (
    SELECT * REPLACE (CASE WHEN isfinite(sale_price) THEN sale_price END AS sale_price)
    FROM home_sales
)
SELECT 'neighborhood' AS field, 'Marrowfen' AS level_name, id, sale_price
FROM sales
WHERE neighborhood = 'Marrowfen'
UNION ALL
SELECT 'kitchen_qual', 'Missing', id, sale_price
FROM sales
WHERE coalesce(kitchen_qual, 'Missing') = 'Missing'
