SELECT p.product_name, CAST(sum(f.revenue) AS DECIMAL(28,4)) AS revenue,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_cnt
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_name
ORDER BY revenue DESC NULLS FIRST, p.product_name NULLS LAST
LIMIT 20
