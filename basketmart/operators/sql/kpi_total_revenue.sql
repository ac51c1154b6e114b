SELECT CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue FROM fact
