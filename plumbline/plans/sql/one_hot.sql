-- The dummy that each listing's categories switch on, with levels from the priced sales.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
training_levels AS (
    SELECT DISTINCT field, coalesce(value, 'Missing') AS level_name
    FROM priced UNPIVOT INCLUDE NULLS (
        value FOR field IN (neighborhood, ms_zoning, kitchen_qual, exter_qual))
),
dummies AS (
    SELECT field, level_name,
        row_number() OVER (PARTITION BY field ORDER BY level_name) - 2 AS dummy_no
    FROM training_levels
    QUALIFY dummy_no >= 0
),
listed AS (
    SELECT listing_id, field, coalesce(value, 'Missing') AS level_name
    FROM listings UNPIVOT INCLUDE NULLS (
        value FOR field IN (neighborhood, ms_zoning, kitchen_qual, exter_qual))
)
SELECT listing_id, field, level_name,
    CASE WHEN dummy_no IS NOT NULL THEN field || '_' || level_name END AS dummy,
    CAST(dummy_no AS INTEGER) AS dummy_no,
    (SELECT CAST(count(*) AS INTEGER) FROM dummies d WHERE d.field = listed.field) AS n_dummies
FROM listed LEFT JOIN dummies USING (field, level_name)
