-- The key columns of the five sales with the smallest ids.
SELECT id, overall_qual, gr_liv_area, year_built, neighborhood,
    CASE WHEN isfinite(sale_price) THEN sale_price END AS sale_price
FROM home_sales
ORDER BY id
LIMIT 5
