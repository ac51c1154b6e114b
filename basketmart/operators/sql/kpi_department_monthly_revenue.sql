SELECT p.department, d.month_start, CAST(sum(d.revenue) AS DECIMAL(28,4)) AS revenue,
       CAST(count(DISTINCT d.order_id) AS BIGINT) AS orders
FROM dated d JOIN dim_product p ON d.product_id = p.product_id
GROUP BY p.department, d.month_start
ORDER BY p.department, d.month_start
