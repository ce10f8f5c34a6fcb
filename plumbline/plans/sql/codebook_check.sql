-- The values that the codebook does not allow.
WITH cells AS (
    SELECT sale, price, field, value
    FROM (SELECT id AS sale, sale_price AS price, CAST(COLUMNS(*) AS VARCHAR) FROM home_sales)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (sale, price))))
)
SELECT field, value AS bad_value, count(*) AS n_rows, min(sale) AS first_id
FROM cells JOIN codebook USING (field)
WHERE len(codes) > 0 AND NOT list_contains(codes, value)
GROUP BY field, value
