SELECT view_name, (SELECT count(*) FROM dim_date) AS row_count
FROM (VALUES ('v_date_month'), ('v_date_week')) AS views(view_name)
