-- The listing numbers that lie beyond those of all priced sales.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
spans AS (
    SELECT field,
        CAST(min(value) AS DOUBLE) AS training_min,
        CAST(max(value) AS DOUBLE) AS training_max
    FROM priced UNPIVOT (value FOR field IN (
        overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area, full_bath,
        tot_rms_abv_grd, overall_cond))
    GROUP BY field
),
listed AS (
    SELECT listing_id, field, value
    FROM listings UNPIVOT (value FOR field IN (
        overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area, full_bath,
        tot_rms_abv_grd, overall_cond))
)
SELECT listing_id, field, value, training_min, training_max
FROM listed JOIN spans USING (field)
WHERE isfinite(value) AND value NOT BETWEEN training_min AND training_max
