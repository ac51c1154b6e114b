SELECT order_id, CAST(order_number AS INTEGER) AS order_date_id,
       DATE '2015-01-01' + CAST(order_number - 1 AS INTEGER) AS order_date
FROM headers
