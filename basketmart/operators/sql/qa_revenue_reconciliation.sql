SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE revenue IS NULL OR unit_price IS NULL OR revenue <> quantity * unit_price) AS BIGINT) AS inconsistent_rows
FROM fact
