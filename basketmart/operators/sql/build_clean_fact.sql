, judged AS (
    SELECT s.*, u.unit_price,
           row_number() OVER (
               PARTITION BY s.order_id, s.product_id
               ORDER BY s.line_ingested_at DESC NULLS LAST, s.add_to_cart_order DESC NULLS LAST,
                        s.reordered DESC NULLS LAST
           ) AS copy
    FROM stg s
    JOIN unit_prices u ON s.product_id = u.product_id
    WHERE s.user_id IS NOT NULL AND u.unit_price IS NOT NULL
      AND s.order_number IN (SELECT date_id FROM dim_date)
)
SELECT order_id, product_id, user_id AS customer_id, order_number AS order_date_id, 1 AS quantity,
       unit_price, unit_price AS revenue, add_to_cart_order, reordered, order_number, order_dow,
       order_hour_of_day, days_since_prior_order
FROM judged
WHERE copy = 1
