SELECT 'kpi_total_revenue' AS kpi_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'kpi_total_orders', 1
UNION ALL SELECT 'kpi_avg_order_value', 1
UNION ALL SELECT 'kpi_avg_basket_size', 1
UNION ALL SELECT 'kpi_weekly_active_customers', (SELECT count(DISTINCT week_start) FROM dated)
UNION ALL SELECT 'kpi_repeat_purchase_rate', 1
UNION ALL SELECT 'kpi_revenue_by_department', (SELECT count(DISTINCT coalesce(p.department, '<null>')) FROM fact f JOIN dim_product p ON f.product_id = p.product_id)
UNION ALL SELECT 'kpi_top_products', (SELECT least(20, count(DISTINCT f.product_id)) FROM fact f JOIN dim_product p ON f.product_id = p.product_id)
UNION ALL SELECT 'kpi_monthly_revenue_growth', (SELECT count(DISTINCT month_start) FROM dated)
UNION ALL SELECT 'kpi_cohort_retention', (SELECT count(*) FROM (SELECT DISTINCT f.cohort_month, d.month_start FROM dated d JOIN (SELECT customer_id, min(month_start) AS cohort_month FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id) f ON d.customer_id = f.customer_id) x)
UNION ALL SELECT 'kpi_orders_per_active_customer', (SELECT count(DISTINCT week_start) FROM dated)
