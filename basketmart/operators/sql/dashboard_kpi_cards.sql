SELECT CAST((SELECT sum(revenue) FROM fact) AS DECIMAL(28,4)) AS total_revenue,
       CAST((SELECT count(DISTINCT order_id) FROM fact) AS BIGINT) AS total_orders,
       (SELECT CAST(sum(revenue) AS DOUBLE) / NULLIF(CAST(count(DISTINCT order_id) AS DOUBLE), 0) FROM fact) AS avg_order_value,
       (SELECT CAST(CASE WHEN count(*) = 0 THEN NULL ELSE CAST((200 * sum(items) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100 END AS DECIMAL(10,2)) FROM baskets) AS avg_basket_size,
       (SELECT CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)
        FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM fact GROUP BY customer_id) c) AS repeat_purchase_rate
