-- Shared WITH prefix: the mart built from the landed tables, in DuckDB SQL.
-- Views shop_orders, basket_lines, products, aisles, departments and
-- base_prices must exist.  Each query file appends its final SELECT.
WITH headers AS (
    SELECT order_id, user_id, order_number, order_dow, order_hour_of_day,
           days_since_prior_order, order_ts, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM shop_orders
    ) ranked
    WHERE rn = 1
),
stg AS (
    SELECT h.order_id, h.user_id, h.order_number, h.order_dow, h.order_hour_of_day,
           h.days_since_prior_order, h.order_ts, l.product_id, l.add_to_cart_order,
           l.reordered, l.ingested_at AS line_ingested_at
    FROM basket_lines l
    JOIN headers h ON l.order_id = h.order_id
),
calendar_bounds AS (
    SELECT greatest(
               DATE '2016-12-31',
               coalesce(max(CAST(order_ts AS DATE)), DATE '2016-12-31'),
               coalesce(max(DATE '2015-01-01' + CAST(order_number - 1 AS INTEGER)), DATE '2016-12-31')
           ) AS last_day
    FROM shop_orders
),
calendar_days AS (
    SELECT CAST(unnest(generate_series(DATE '2015-01-01', (SELECT last_day FROM calendar_bounds), INTERVAL 1 DAY)) AS DATE) AS d
),
dim_date AS (
    SELECT CAST(d - DATE '2015-01-01' + 1 AS INTEGER) AS date_id,
           d AS date,
           CAST(year(d) AS INTEGER) AS year,
           CAST(month(d) AS INTEGER) AS month,
           CAST(day(d) AS INTEGER) AS day,
           CAST(dayofweek(d) AS INTEGER) AS dow,
           strftime(d, '%Y-%m-%d') AS date_iso
    FROM calendar_days
),
dim_product AS (
    SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, dp.department
    FROM (SELECT DISTINCT * FROM products) p
    JOIN aisles a ON p.aisle_id = a.aisle_id
    JOIN departments dp ON p.department_id = dp.department_id
),
dim_customer AS (
    SELECT user_id AS customer_id,
           count(DISTINCT order_id) AS total_orders,
           min(order_number) AS first_order_number,
           max(order_number) AS last_order_number,
           max(days_since_prior_order) AS max_days_since_prior
    FROM headers
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
unit_prices AS (
    SELECT p.product_id, p.department_id,
           CAST(b.department_base_price * (1 + (p.product_id % 5) * 0.05) AS DECIMAL(18,4)) AS unit_price
    FROM dim_product p
    LEFT JOIN base_prices b ON p.department_id = b.department_id
),
fact AS (
    SELECT s.order_id, s.product_id, s.user_id AS customer_id,
           CAST(s.order_number AS INTEGER) AS order_date_id,
           CAST(1 AS INTEGER) AS quantity,
           u.unit_price,
           CAST(1 * u.unit_price AS DECIMAL(18,4)) AS revenue,
           s.add_to_cart_order, s.reordered, s.order_number, s.order_dow,
           s.order_hour_of_day, s.days_since_prior_order
    FROM stg s
    LEFT JOIN unit_prices u ON s.product_id = u.product_id
),
dated AS (
    SELECT f.*, c.date AS order_date,
           CAST(date_trunc('week', c.date) AS DATE) AS week_start,
           CAST(date_trunc('month', c.date) AS DATE) AS month_start
    FROM fact f
    JOIN dim_date c ON f.order_date_id = c.date_id
),
baskets AS (
    SELECT order_id, count(DISTINCT product_id) AS items
    FROM fact
    GROUP BY order_id
)
