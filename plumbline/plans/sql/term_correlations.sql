-- The correlation of every two numeric terms of the full model, where a sale has both.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
terms AS (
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
placed AS (
    SELECT id, term, value, list_position(numeric_terms, term) AS place
    FROM terms JOIN model_specs ON model = 'M5'
),
pairs AS (
    SELECT a.term AS term_a, b.term AS term_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM placed a JOIN placed b ON a.id = b.id AND a.place < b.place
)
SELECT term_a, term_b, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY term_a, term_b
