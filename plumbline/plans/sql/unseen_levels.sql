-- The listing levels that no priced sale has.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
training_levels AS (
    SELECT DISTINCT field, coalesce(value, 'Missing') AS level_name
    FROM priced UNPIVOT INCLUDE NULLS (
        value FOR field IN (neighborhood, ms_zoning, kitchen_qual, exter_qual))
),
listed AS (
    SELECT listing_id, field, coalesce(value, 'Missing') AS level_name
    FROM listings UNPIVOT INCLUDE NULLS (
        value FOR field IN (neighborhood, ms_zoning, kitchen_qual, exter_qual))
)
SELECT field, level_name, count(*) AS n_listings, min(listing_id) AS first_listing_id,
    (SELECT min(level_name) FROM training_levels t WHERE t.field = listed.field) AS scored_as
FROM listed ANTI JOIN training_levels USING (field, level_name)
GROUP BY field, level_name
