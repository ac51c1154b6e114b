SELECT product_id, department_id, unit_price FROM unit_prices
