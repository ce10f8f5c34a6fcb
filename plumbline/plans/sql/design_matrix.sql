-- The nonzero cells of the listings' design matrix for the full model.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
training_terms AS (
    SELECT id, term, CASE WHEN isfinite(value) THEN value END AS value
    FROM (
        SELECT id,
            overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area,
            full_bath, tot_rms_abv_grd,
            CAST(gr_liv_area AS DOUBLE) * gr_liv_area AS gr_liv_area_sq,
            CAST(year_built AS DOUBLE) * year_built AS year_built_sq,
            CAST(lot_area AS DOUBLE) * lot_area AS lot_area_sq,
            CAST(overall_qual AS DOUBLE) * gr_liv_area AS qual_x_area,
            CAST(neighborhood IS NOT DISTINCT FROM 'Highquill' AS DOUBLE) * gr_liv_area
                AS premium_x_area,
            CAST(year_built AS DOUBLE) * overall_cond AS year_x_cond
        FROM priced
    ) UNPIVOT INCLUDE NULLS (value FOR term IN (COLUMNS(* EXCLUDE (id))))
),
medians AS (
    SELECT term, median(value) AS fill FROM training_terms GROUP BY term HAVING fill IS NOT NULL
),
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
features AS (
    SELECT model, term, NULL AS level_name, fill, [0, list_position(numeric_terms, term)] AS place
    FROM model_specs JOIN medians ON list_contains(numeric_terms, term)
    UNION ALL
    SELECT model, field, level_name, NULL, [1, list_position(categorical_terms, field), dummy_no]
    FROM model_specs JOIN dummies ON list_contains(categorical_terms, field)
),
slots AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY model ORDER BY place) - 1 AS INTEGER) AS slot
    FROM features
),
listing_terms AS (
    SELECT listing_id, term, CASE WHEN isfinite(value) THEN value END AS value
    FROM (
        SELECT listing_id,
            overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area,
            full_bath, tot_rms_abv_grd,
            CAST(gr_liv_area AS DOUBLE) * gr_liv_area AS gr_liv_area_sq,
            CAST(year_built AS DOUBLE) * year_built AS year_built_sq,
            CAST(lot_area AS DOUBLE) * lot_area AS lot_area_sq,
            CAST(overall_qual AS DOUBLE) * gr_liv_area AS qual_x_area,
            CAST(neighborhood IS NOT DISTINCT FROM 'Highquill' AS DOUBLE) * gr_liv_area
                AS premium_x_area,
            CAST(year_built AS DOUBLE) * overall_cond AS year_x_cond
        FROM listings
    ) UNPIVOT INCLUDE NULLS (value FOR term IN (COLUMNS(* EXCLUDE (listing_id))))
),
listed AS (
    SELECT listing_id, field, coalesce(value, 'Missing') AS level_name
    FROM listings UNPIVOT INCLUDE NULLS (
        value FOR field IN (neighborhood, ms_zoning, kitchen_qual, exter_qual))
)
SELECT listing_id, slot, coalesce(value, fill) AS cell_value
FROM listing_terms JOIN slots USING (term)
WHERE model = 'M5' AND cell_value != 0
UNION ALL
SELECT listing_id, slot, 1
FROM listed JOIN slots ON term = field AND slots.level_name = listed.level_name
WHERE model = 'M5'
