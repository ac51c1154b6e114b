SELECT 'shop_orders' AS table_name, CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) d) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) d GROUP BY order_id HAVING count(*) > 1) k) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'basket_lines', (SELECT count(*) FROM basket_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_lines) d),
       (SELECT count(*) FROM basket_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_lines) d),
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM basket_lines) d GROUP BY order_id HAVING count(*) > 1) k)
UNION ALL
SELECT 'products', (SELECT count(*) FROM products),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products) d),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products) d),
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) d GROUP BY product_id HAVING count(*) > 1) k)
