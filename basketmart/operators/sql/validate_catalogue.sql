SELECT p.product_id, p.aisle_id, p.department_id,
       CASE WHEN a.aisle_id IS NULL THEN 'unknown_aisle'
            WHEN d.department_id IS NULL THEN 'unknown_department'
            WHEN b.department_id IS NULL THEN 'unpriced_department' END AS reason
FROM (SELECT DISTINCT product_id, aisle_id, department_id FROM products) p
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
LEFT JOIN base_prices b ON p.department_id = b.department_id
WHERE a.aisle_id IS NULL OR d.department_id IS NULL OR b.department_id IS NULL
