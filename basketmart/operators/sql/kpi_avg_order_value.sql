SELECT CAST(sum(revenue) AS DOUBLE) / NULLIF(CAST(count(DISTINCT order_id) AS DOUBLE), 0) AS avg_order_value
FROM fact
