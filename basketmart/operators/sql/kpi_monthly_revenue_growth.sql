SELECT month_start, revenue, orders,
       CAST(revenue - lag(revenue) OVER (ORDER BY month_start) AS DECIMAL(29,4)) AS revenue_change,
       CAST(revenue - lag(revenue) OVER (ORDER BY month_start) AS DOUBLE)
         / NULLIF(CAST(lag(revenue) OVER (ORDER BY month_start) AS DOUBLE), 0) AS revenue_mom_growth
FROM (SELECT month_start, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM dated GROUP BY month_start) m
ORDER BY month_start
