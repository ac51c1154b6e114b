SELECT p.department, CAST(sum(f.revenue) AS DECIMAL(28,4)) AS revenue
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.department
ORDER BY revenue DESC NULLS FIRST, p.department
