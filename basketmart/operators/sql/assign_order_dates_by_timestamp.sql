SELECT order_id,
       CAST(CAST(order_ts AS DATE) - DATE '2015-01-01' + 1 AS INTEGER) AS order_date_id,
       CAST(order_ts AS DATE) AS order_date
FROM headers
