, cohort_src AS (
    SELECT DISTINCT customer_id, month_start FROM dated WHERE customer_id IS NOT NULL
), firsts AS (
    SELECT customer_id, min(month_start) AS cohort_month FROM cohort_src GROUP BY customer_id
), activity AS (
    SELECT f.cohort_month, s.month_start AS activity_month, count(*) AS active_customers
    FROM cohort_src s JOIN firsts f ON s.customer_id = f.customer_id
    GROUP BY f.cohort_month, s.month_start
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT a.cohort_month,
       CAST(((year(a.activity_month) - year(a.cohort_month)) * 12 + month(a.activity_month) - month(a.cohort_month)) % 12 AS INTEGER) AS months_since_cohort,
       CAST(a.active_customers AS BIGINT) AS active_customers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention_rate
FROM activity a JOIN sizes s ON a.cohort_month = s.cohort_month
ORDER BY a.cohort_month, months_since_cohort, a.activity_month
