-- The mean, deviation and range of the key variables, as numbers and as text.
WITH finite AS (
    SELECT field, CASE WHEN isfinite(value) THEN value END AS value
    FROM home_sales UNPIVOT INCLUDE NULLS (value FOR field IN (
        sale_price, overall_qual, gr_liv_area, total_bsmt_sf, garage_cars, year_built, lot_area,
        full_bath))
),
summary AS (
    SELECT field,
        count(value) AS n_values,
        avg(value) AS mean_value,
        stddev_samp(value) AS std_value,
        min(value) AS min_value,
        max(value) AS max_value
    FROM finite
    GROUP BY field
)
SELECT *,
    CASE WHEN field IN ('overall_qual', 'garage_cars', 'full_bath')
        THEN printf('%.2f', COLUMNS('(.*)_value$'))
        ELSE format('{:,}', CAST(round_even(COLUMNS('(.*)_value$'), 0) AS BIGINT))
    END AS "\1_text"
FROM summary
