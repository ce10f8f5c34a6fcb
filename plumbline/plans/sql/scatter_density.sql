-- Each core feature against the price, as counts on a 50 by 50 grid.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
pairs AS (
    SELECT id, feature, CAST(x AS DOUBLE) AS x, sale_price
    FROM priced UNPIVOT (x FOR feature IN (
        overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area, full_bath,
        tot_rms_abv_grd))
),
spans AS (
    SELECT feature, min(x) AS x_lo, max(x) AS x_hi, min(sale_price) AS y_lo, max(sale_price) AS y_hi
    FROM pairs
    GROUP BY feature
)
SELECT feature,
    CAST(CASE WHEN x_lo = x_hi THEN 25
        ELSE least(floor(50 * (x - x_lo) / (x_hi - x_lo)), 49) END AS INTEGER) AS x_bin,
    CAST(CASE WHEN y_lo = y_hi THEN 25
        ELSE least(floor(50 * (sale_price - y_lo) / (y_hi - y_lo)), 49) END AS INTEGER) AS y_bin,
    count(*) AS n_rows
FROM pairs JOIN spans USING (feature)
GROUP BY ALL
