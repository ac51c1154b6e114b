SELECT department, CAST(rnk AS INTEGER) AS rank_in_department, product_id, product_name, revenue, orders_cnt
FROM (
    SELECT p.department, f.product_id, p.product_name,
           CAST(sum(f.revenue) AS DECIMAL(28,4)) AS revenue,
           CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_cnt,
           row_number() OVER (PARTITION BY p.department ORDER BY sum(f.revenue) DESC NULLS FIRST, f.product_id) AS rnk
    FROM fact f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.department, f.product_id, p.product_name
) r
WHERE rnk <= 5
ORDER BY department, rank_in_department
