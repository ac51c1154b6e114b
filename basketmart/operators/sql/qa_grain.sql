SELECT order_id, product_id, CAST(count(*) AS BIGINT) AS row_count
FROM fact GROUP BY order_id, product_id HAVING count(*) > 1
ORDER BY row_count DESC, order_id, product_id
