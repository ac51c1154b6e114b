, landings AS (
    SELECT CAST(date_trunc('week', ingested_at AT TIME ZONE 'UTC') AS DATE) + 7 AS review_date FROM shop_orders
    UNION ALL
    SELECT CAST(date_trunc('week', ingested_at AT TIME ZONE 'UTC') AS DATE) + 7 FROM basket_lines
),
reviews AS (
    SELECT CAST(unnest(generate_series((SELECT min(review_date) FROM landings), (SELECT max(review_date) FROM landings),
                                       INTERVAL 7 DAY)) AS DATE) AS review_date
),
known_headers AS (
    SELECT r.review_date, o.order_id, max(o.ingested_at) AS ingested_at
    FROM reviews r JOIN shop_orders o ON o.ingested_at AT TIME ZONE 'UTC' < r.review_date
    GROUP BY 1, 2
),
versions AS (SELECT DISTINCT order_id, ingested_at, user_id, order_number FROM shop_orders),
known_fact AS (
    SELECT k.review_date, l.order_id, l.product_id, v.user_id AS customer_id, v.order_number AS order_date_id, u.unit_price AS revenue
    FROM known_headers k
    JOIN versions v ON v.order_id = k.order_id AND v.ingested_at = k.ingested_at
    JOIN basket_lines l ON l.order_id = k.order_id AND l.ingested_at AT TIME ZONE 'UTC' < k.review_date
    LEFT JOIN unit_prices u ON l.product_id = u.product_id
),
totals AS (
    SELECT review_date, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders,
           count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL)
               + count(*) FILTER (WHERE order_date_id IS NULL) AS null_keys,
           count(DISTINCT coalesce(CAST(product_id AS VARCHAR), '<null>'))
               FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)) AS orphan_products,
           count(*) FILTER (WHERE revenue IS NULL) AS inconsistent_revenue
    FROM known_fact GROUP BY 1
),
per_basket AS (SELECT review_date, order_id, count(DISTINCT product_id) AS items FROM known_fact GROUP BY 1, 2),
basket_totals AS (SELECT review_date, sum(items) AS items, count(*) AS n FROM per_basket GROUP BY 1),
per_customer AS (SELECT review_date, customer_id, count(DISTINCT order_id) AS orders FROM known_fact GROUP BY 1, 2),
customer_totals AS (SELECT review_date, count(*) FILTER (WHERE orders >= 2) AS repeating, count(*) AS n FROM per_customer GROUP BY 1),
repeated AS (
    SELECT review_date, count(*) AS n
    FROM (SELECT review_date FROM known_fact GROUP BY review_date, order_id, product_id HAVING count(*) > 1) GROUP BY 1
)
SELECT r.review_date, CAST(t.revenue AS DECIMAL(28,4)) AS total_revenue, coalesce(t.orders, 0) AS total_orders,
       CAST(t.revenue AS DOUBLE) / t.orders AS avg_order_value,
       CAST(CAST((200 * b.items + b.n) // (2 * b.n) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS avg_basket_size,
       CAST(c.repeating AS DOUBLE) / c.n AS repeat_purchase_rate,
       coalesce(d.n, 0) AS repeated_keys, coalesce(t.null_keys, 0) AS null_keys,
       coalesce(t.orphan_products, 0) AS orphan_products, coalesce(t.inconsistent_revenue, 0) AS inconsistent_revenue
FROM reviews r
LEFT JOIN totals t USING (review_date)
LEFT JOIN basket_totals b USING (review_date)
LEFT JOIN customer_totals c USING (review_date)
LEFT JOIN repeated d USING (review_date)
ORDER BY r.review_date
