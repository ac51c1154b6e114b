, periods AS (
    SELECT 'day' AS period, order_date AS period_start, customer_id FROM dated
    UNION ALL SELECT 'week', week_start, customer_id FROM dated
    UNION ALL SELECT 'month', month_start, customer_id FROM dated
)
SELECT period, period_start, count(DISTINCT customer_id) AS active_customers
FROM (SELECT period, CAST(period_start AS DATE) AS period_start, customer_id FROM periods)
GROUP BY 1, 2 ORDER BY 1, 2
