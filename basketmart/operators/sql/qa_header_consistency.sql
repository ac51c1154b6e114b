SELECT order_id, order_dow, order_hour_of_day,
       CAST(dayofweek(order_ts) AS INTEGER) AS expected_dow, CAST(hour(order_ts) AS INTEGER) AS expected_hour
FROM headers
WHERE order_ts IS NOT NULL
  AND (order_dow IS DISTINCT FROM CAST(dayofweek(order_ts) AS INTEGER)
       OR order_hour_of_day IS DISTINCT FROM CAST(hour(order_ts) AS INTEGER))
