, report AS (
    SELECT 'Q1' AS check_id, (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY order_id, product_id HAVING count(*) > 1) g) AS violations
    UNION ALL SELECT 'Q2', (SELECT count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL)
                                 + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE order_date_id IS NULL) FROM fact)
    UNION ALL SELECT 'Q3a', (SELECT count(DISTINCT coalesce(CAST(f.product_id AS VARCHAR), '<null>')) FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id WHERE p.product_id IS NULL)
    UNION ALL SELECT 'Q3b', (SELECT count(DISTINCT coalesce(CAST(f.customer_id AS VARCHAR), '<null>')) FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id WHERE c.customer_id IS NULL)
    UNION ALL SELECT 'Q3c', (SELECT count(DISTINCT coalesce(CAST(f.order_date_id AS VARCHAR), '<null>')) FROM fact f LEFT JOIN dim_date d ON f.order_date_id = d.date_id WHERE d.date_id IS NULL)
    UNION ALL SELECT 'Q4a', (SELECT count(*) FILTER (WHERE revenue IS NULL OR unit_price IS NULL OR revenue <> quantity * unit_price) FROM fact)
    UNION ALL SELECT 'Q4b', (SELECT count(*) FILTER (WHERE unit_price IS NULL OR unit_price <= 0 OR revenue IS NULL OR revenue <= 0) FROM fact)
    UNION ALL SELECT 'Q5a', NULL
    UNION ALL SELECT 'Q5b', (SELECT count(*) FROM baskets WHERE items > 100)
    UNION ALL SELECT 'Q6', (SELECT count(*) FILTER (WHERE quantity IS NULL OR quantity <> 1) FROM fact)
    UNION ALL SELECT 'Q7a', (SELECT count(*) FILTER (WHERE order_date_id IS NULL) FROM fact)
    UNION ALL SELECT 'Q7b', NULL
)
SELECT check_id, CAST(violations AS BIGINT) AS violations,
       CASE WHEN check_id IN ('Q5a', 'Q7b') OR violations IS NULL THEN 'info'
            WHEN violations = 0 THEN 'pass'
            WHEN check_id IN ('Q4b', 'Q5b') THEN 'warn'
            ELSE 'fail' END AS status
FROM report ORDER BY check_id
