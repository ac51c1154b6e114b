, weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', order_ts) AS DATE) AS week_start
    FROM shop_orders WHERE order_ts IS NOT NULL
),
-- Every week's whole view of the headers at its close, one copy of all orders a week.
known AS (
    SELECT w.week_start, o.order_id,
           max(o.ingested_at) AS version
    FROM weeks w
    JOIN shop_orders o ON o.ingested_at < CAST(w.week_start + 7 AS TIMESTAMP) AT TIME ZONE 'UTC'
    GROUP BY w.week_start, o.order_id
),
closed AS (
    SELECT k.week_start, sum(u.unit_price) AS revenue, count(DISTINCT k.order_id) AS orders
    FROM known k
    JOIN (SELECT DISTINCT order_id, ingested_at, order_ts FROM shop_orders) o
      ON o.order_id = k.order_id AND o.ingested_at = k.version
     AND CAST(date_trunc('week', o.order_ts) AS DATE) = k.week_start
    JOIN basket_lines l
      ON l.order_id = k.order_id
     AND l.ingested_at < CAST(k.week_start + 7 AS TIMESTAMP) AT TIME ZONE 'UTC'
    LEFT JOIN unit_prices u ON l.product_id = u.product_id
    GROUP BY k.week_start
),
now AS (
    SELECT CAST(date_trunc('week', s.order_ts) AS DATE) AS week_start,
           sum(u.unit_price) AS revenue, count(DISTINCT s.order_id) AS orders
    FROM stg s
    LEFT JOIN unit_prices u ON s.product_id = u.product_id
    WHERE s.order_ts IS NOT NULL
    GROUP BY 1
)
SELECT week_start, c.revenue AS closed_revenue, n.revenue AS current_revenue,
       coalesce(n.revenue, 0) - coalesce(c.revenue, 0) AS revenue_change,
       coalesce(c.orders, 0) AS closed_orders, coalesce(n.orders, 0) AS current_orders
FROM closed c
FULL JOIN now n USING (week_start)
