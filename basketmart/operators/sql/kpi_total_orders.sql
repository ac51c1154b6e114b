SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM fact
