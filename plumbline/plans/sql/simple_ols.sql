-- One straight line of the price, in thousands, on each core feature.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price)),
pairs AS (
    SELECT id, feature, CAST(x AS DOUBLE) AS x, sale_price
    FROM priced UNPIVOT (x FOR feature IN (
        overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area, full_bath,
        tot_rms_abv_grd))
),
points AS (SELECT feature, x, sale_price / 1000 AS y FROM pairs),
features AS (
    SELECT unnest([
        'overall_qual', 'gr_liv_area', 'total_bsmt_sf', 'garage_cars', 'year_built', 'lot_area',
        'full_bath', 'tot_rms_abv_grd']) AS feature
)
SELECT feature, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
    r * r AS r2
FROM features LEFT JOIN points USING (feature)
GROUP BY feature
