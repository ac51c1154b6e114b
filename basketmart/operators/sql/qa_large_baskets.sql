SELECT order_id, CAST(items AS BIGINT) AS items_per_order FROM baskets
WHERE items > 100 ORDER BY items DESC, order_id LIMIT 100
