-- Control totals for the training and the validation side of each fold.
WITH folded AS (
    SELECT *, CAST(CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) % 5 AS INTEGER) AS own_fold
    FROM home_sales
    WHERE isfinite(sale_price)
),
sides AS (
    SELECT CAST(range AS INTEGER) AS fold, unnest(['train', 'validation']) AS side FROM range(5)
)
SELECT fold, side, count(id) AS n_rows, sum(sale_price) AS total_price,
    min(id) AS min_id, max(id) AS max_id
FROM sides LEFT JOIN folded ON (own_fold = fold) = (side = 'validation')
GROUP BY fold, side
