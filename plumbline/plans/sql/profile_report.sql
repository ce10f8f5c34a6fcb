-- The shape of the sales table, the price's distribution and the errors of constant guesses.
WITH priced AS (SELECT * FROM home_sales WHERE isfinite(sale_price))
SELECT (SELECT count(*) FROM home_sales) AS n_rows,
    (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE home_sales)) AS n_columns,
    count(*) AS n_priced,
    avg(sale_price) AS mean_price,
    median(sale_price) AS median_price,
    stddev_samp(sale_price) AS std_price,
    min(sale_price) AS min_price,
    max(sale_price) AS max_price,
    CASE WHEN count(sale_price) < 3 THEN NULL
        WHEN min(sale_price) = max(sale_price) THEN 0
        ELSE skewness(sale_price) END AS skewness,
    avg(abs(sale_price - (SELECT median(sale_price) FROM priced))) AS baseline_mae,
    stddev_pop(sale_price) AS baseline_rmse
FROM priced
