SELECT date_id, date, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(isoyear(date) AS VARCHAR) || '-' || lpad(CAST(weekofyear(date) AS VARCHAR), 2, '0') AS iso_year_week
FROM dim_date
