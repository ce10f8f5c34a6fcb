-- The null, NaN and infinite values in every column.
WITH cells AS (
    SELECT sale, price, field, value
    FROM (SELECT id AS sale, sale_price AS price, CAST(COLUMNS(*) AS VARCHAR) FROM home_sales)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (sale, price))))
),
layout AS (
    SELECT column_name, column_type, CAST(row_number() OVER () AS INTEGER) AS ordinal
    FROM (DESCRIBE home_sales)
)
SELECT column_name, ordinal,
    count(sale) AS n_rows,
    count(sale) FILTER (
        value IS NULL OR (column_type = 'DOUBLE' AND NOT isfinite(TRY_CAST(value AS DOUBLE)))
    ) AS n_missing,
    n_missing / nullif(n_rows, 0) AS missing_share
FROM layout LEFT JOIN cells ON field = column_name
GROUP BY column_name, ordinal
