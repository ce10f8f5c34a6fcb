-- The listings' numeric terms, with gaps filled by the medians of the priced sales.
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
medians AS (SELECT term, median(value) AS fill FROM training_terms GROUP BY term),
filled AS (
    SELECT listing_id, term, CASE WHEN fill IS NOT NULL THEN coalesce(value, fill) END AS value
    FROM listing_terms LEFT JOIN medians USING (term)
)
SELECT *
FROM filled PIVOT (max(value) FOR term IN (
    'overall_qual', 'gr_liv_area', 'total_bsmt_sf', 'garage_cars', 'year_built', 'lot_area',
    'full_bath', 'tot_rms_abv_grd', 'gr_liv_area_sq', 'year_built_sq', 'lot_area_sq',
    'qual_x_area', 'premium_x_area', 'year_x_cond'))
