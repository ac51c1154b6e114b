SELECT order_dow, order_hour_of_day, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT user_id) AS BIGINT) AS customers
FROM headers GROUP BY order_dow, order_hour_of_day ORDER BY order_dow, order_hour_of_day
