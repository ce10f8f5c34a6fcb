-- The sales after each has been replaced by, or added as, its latest message in the feed.
WITH latest AS (
    SELECT * EXCLUDE (message_id, recorded_at, received_at)
    FROM sale_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC, message_id DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS origin FROM home_sales ANTI JOIN latest USING (id)
    UNION ALL BY NAME
    SELECT *, CASE WHEN id IN (SELECT id FROM home_sales) THEN 'updated' ELSE 'inserted' END AS origin
    FROM latest
)
SELECT id, ms_zoning,
    CASE WHEN isfinite(lot_frontage) THEN lot_frontage END AS lot_frontage,
    lot_area, neighborhood, overall_qual, overall_cond, year_built, exter_qual, total_bsmt_sf,
    gr_liv_area, full_bath, kitchen_qual, tot_rms_abv_grd, garage_cars,
    mo_sold, yr_sold, sale_type, sale_condition,
    CASE WHEN isfinite(sale_price) THEN sale_price END AS sale_price,
    origin
FROM merged
