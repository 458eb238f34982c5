-- Product rows bound to the declared record type.
SELECT CAST(id AS VARCHAR) AS id, CAST(price AS DOUBLE) AS price, CAST(stock AS BIGINT) AS stock, status,
       CAST(NULL AS DATE) AS launch_date
FROM product_info
