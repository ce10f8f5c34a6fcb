-- Each fold's errors when it is guessed by the median and the mean of the other folds.
WITH folded AS (
    SELECT *, CAST(CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) % 5 AS INTEGER) AS own_fold
    FROM home_sales
    WHERE isfinite(sale_price)
),
guesses AS (
    SELECT fold, median(sale_price) AS train_median, avg(sale_price) AS train_mean
    FROM (SELECT DISTINCT own_fold AS fold FROM folded) LEFT JOIN folded ON own_fold != fold
    GROUP BY fold
),
errors AS (
    SELECT fold, count(*) AS n_rows, train_median, train_mean,
        avg(abs(sale_price - train_median)) AS mae,
        sqrt(avg(pow(sale_price - train_mean, 2))) AS rmse
    FROM guesses JOIN folded ON own_fold = fold
    GROUP BY fold, train_median, train_mean
)
SELECT *, avg(mae) OVER () AS cv_mae, avg(rmse) OVER () AS cv_rmse
FROM errors
