SELECT * FROM fact
WHERE unit_price IS NULL OR unit_price <= 0 OR revenue IS NULL OR revenue <= 0
ORDER BY order_id NULLS LAST, product_id NULLS LAST, customer_id NULLS LAST, order_date_id NULLS LAST,
         quantity NULLS LAST, unit_price NULLS LAST, revenue NULLS LAST, add_to_cart_order NULLS LAST,
         reordered NULLS LAST, order_number NULLS LAST, order_dow NULLS LAST, order_hour_of_day NULLS LAST,
         days_since_prior_order NULLS LAST
LIMIT 100
