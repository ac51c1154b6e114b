, basket AS (
    SELECT DISTINCT s.order_id, s.product_id
    FROM stg s
    JOIN dim_product p ON s.product_id = p.product_id
),
bought AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
    FROM basket a
    JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT p.product_id, p.other_product_id, p.orders_together,
       p.orders_together / x.orders AS confidence,
       (p.orders_together / x.orders) / (y.orders / (SELECT count(DISTINCT order_id) FROM basket)) AS lift
FROM pairs p
JOIN bought x ON p.product_id = x.product_id
JOIN bought y ON p.other_product_id = y.product_id
