SELECT 'stg_order_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'fact_orders', CAST(count(*) AS BIGINT) FROM fact
