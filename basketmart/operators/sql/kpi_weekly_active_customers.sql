SELECT week_start, CAST(count(DISTINCT customer_id) AS BIGINT) AS weekly_active_customers
FROM dated GROUP BY week_start ORDER BY week_start
