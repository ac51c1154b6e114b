SELECT CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS repeat_purchase_rate
FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM fact GROUP BY customer_id) c
