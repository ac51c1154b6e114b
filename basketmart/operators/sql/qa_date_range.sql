SELECT min(d.date) AS first_order_date, max(d.date) AS last_order_date
FROM fact f JOIN dim_date d ON f.order_date_id = d.date_id
