, spent AS (
    SELECT f.customer_id, CAST(date_trunc('month', CAST(h.order_ts AS DATE)) AS DATE) AS m, sum(coalesce(f.revenue, 0)) AS revenue
    FROM fact f JOIN headers h ON f.order_id = h.order_id
    WHERE h.order_ts IS NOT NULL
    GROUP BY 1, 2
),
months AS (
    SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM spent)
),
parts AS (
    SELECT t.m, s.revenue, p.revenue AS earlier,
           EXISTS (SELECT 1 FROM spent e WHERE e.customer_id IS NOT DISTINCT FROM s.customer_id AND e.m < t.m) AS known
    FROM months t JOIN spent s ON s.m = t.m
    LEFT JOIN spent p ON p.m = t.before AND p.customer_id IS NOT DISTINCT FROM s.customer_id
),
lost AS (
    SELECT t.m, sum(p.revenue) AS revenue
    FROM months t JOIN spent p ON p.m = t.before
    WHERE NOT EXISTS (SELECT 1 FROM spent s WHERE s.m = t.m AND s.customer_id IS NOT DISTINCT FROM p.customer_id)
    GROUP BY 1
)
SELECT p.m AS month_start,
       CAST(sum(p.revenue) AS DECIMAL(28,4)) AS revenue,
       CAST(coalesce(sum(p.revenue) FILTER (WHERE NOT known), 0) AS DECIMAL(28,4)) AS new_revenue,
       CAST(coalesce(sum(p.revenue) FILTER (WHERE known AND earlier IS NULL), 0) AS DECIMAL(28,4)) AS returned_revenue,
       CAST(coalesce(sum(p.revenue - earlier) FILTER (WHERE p.revenue > earlier), 0) AS DECIMAL(28,4)) AS increase,
       CAST(coalesce(sum(p.revenue - earlier) FILTER (WHERE p.revenue < earlier), 0) AS DECIMAL(28,4)) AS decrease,
       CAST(-coalesce(max(l.revenue), 0) AS DECIMAL(28,4)) AS lost_revenue
FROM parts p LEFT JOIN lost l ON l.m = p.m
GROUP BY 1 ORDER BY 1
