SELECT column_name, null_count, total_rows,
       CAST(CASE WHEN total_rows = 0 THEN NULL ELSE CAST((20000 * null_count + total_rows) // (2 * total_rows) AS DECIMAL(20,0)) / 100 END AS DECIMAL(5,2)) AS null_pct
FROM (
    SELECT 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM fact
    UNION ALL SELECT 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM fact
    UNION ALL SELECT 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM fact
    UNION ALL SELECT 'order_date_id', CAST(count(*) FILTER (WHERE order_date_id IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM fact
) c
