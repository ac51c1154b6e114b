SELECT date_id, date, CAST(date_trunc('month', date) AS DATE) AS month_start,
       strftime(date, '%Y-%m') AS month_yyyy_mm
FROM dim_date
