SELECT w.week_start, w.revenue, w.orders, w.active_customers,
       CAST(w.revenue AS DOUBLE) / NULLIF(CAST(w.orders AS DOUBLE), 0) AS avg_order_value,
       b.avg_basket_size
FROM (SELECT week_start, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
      FROM dated GROUP BY week_start) w
JOIN (SELECT week_start, CAST(avg(items) AS DOUBLE) AS avg_basket_size
      FROM (SELECT week_start, order_id, count(DISTINCT product_id) AS items FROM dated GROUP BY week_start, order_id) o
      GROUP BY week_start) b ON w.week_start = b.week_start
ORDER BY w.week_start
