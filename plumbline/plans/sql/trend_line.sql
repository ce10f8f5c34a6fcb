-- Each core feature's price line, in thousands, at 300 evenly spaced points.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
pairs AS (
    SELECT id, feature, CAST(x AS DOUBLE) AS x, sale_price
    FROM priced UNPIVOT (x FOR feature IN (
        overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area, full_bath,
        tot_rms_abv_grd))
),
lines AS (
    SELECT feature, min(x) AS lo, max(x) AS hi,
        regr_slope(sale_price / 1000, x) AS slope,
        regr_intercept(sale_price / 1000, x) AS intercept
    FROM pairs
    GROUP BY feature
    HAVING lo < hi
)
SELECT feature, CAST(step AS INTEGER) AS point_no,
    lo + step * (hi - lo) / 299 AS x,
    intercept + slope * x AS fitted_k
FROM (SELECT *, unnest(range(300)) AS step FROM lines)
