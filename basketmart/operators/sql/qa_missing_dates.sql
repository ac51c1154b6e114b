SELECT CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE order_date_id IS NULL) AS BIGINT) AS missing_date_id FROM fact
