, hdr AS (
    SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS landing_date,
           count(*) AS header_rows,
           count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(CAST(order_ts AS TIMESTAMP)) > 86400000000) AS late_header_rows
    FROM shop_orders GROUP BY 1
), lns AS (
    SELECT CAST(l.ingested_at AT TIME ZONE 'UTC' AS DATE) AS landing_date,
           count(*) AS line_rows,
           count(*) FILTER (WHERE epoch_us(l.ingested_at) - epoch_us(CAST(h.order_ts AS TIMESTAMP)) > 86400000000) AS late_line_rows
    FROM basket_lines l LEFT JOIN headers h ON l.order_id = h.order_id GROUP BY 1
)
SELECT coalesce(hdr.landing_date, lns.landing_date) AS landing_date,
       CAST(coalesce(header_rows, 0) AS BIGINT) AS header_rows, CAST(coalesce(late_header_rows, 0) AS BIGINT) AS late_header_rows,
       CAST(coalesce(line_rows, 0) AS BIGINT) AS line_rows, CAST(coalesce(late_line_rows, 0) AS BIGINT) AS late_line_rows
FROM hdr FULL OUTER JOIN lns ON hdr.landing_date = lns.landing_date
ORDER BY 1
