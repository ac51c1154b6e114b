SELECT CAST(date_trunc('month', CAST(h.order_ts AS DATE)) AS DATE) AS month_start,
       CAST(sum(f.revenue) AS DECIMAL(28,4)) AS revenue,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact f JOIN headers h ON f.order_id = h.order_id
WHERE h.order_ts IS NOT NULL
GROUP BY 1 ORDER BY 1
