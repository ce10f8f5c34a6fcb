-- Every sale's fold.
SELECT id, CAST(CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold
FROM home_sales
