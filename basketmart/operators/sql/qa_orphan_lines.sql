SELECT order_id, CAST(count(*) AS BIGINT) AS line_rows, min(ingested_at) AS first_ingested_at
FROM basket_lines WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
