SELECT month_start AS period_start, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM dated GROUP BY month_start ORDER BY period_start
