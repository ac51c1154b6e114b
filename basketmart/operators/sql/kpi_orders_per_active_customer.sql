SELECT week_start, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT order_id) AS DOUBLE) / NULLIF(CAST(count(DISTINCT customer_id) AS DOUBLE), 0) AS orders_per_active_customer
FROM dated GROUP BY week_start ORDER BY week_start
