-- Each core feature with the price in thousands, wherever a sale has both.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
pairs AS (
    SELECT id, feature, CAST(x AS DOUBLE) AS x, sale_price
    FROM priced UNPIVOT (x FOR feature IN (
        overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area, full_bath,
        tot_rms_abv_grd))
)
SELECT id, feature, x, sale_price / 1000 AS price_k
FROM pairs
