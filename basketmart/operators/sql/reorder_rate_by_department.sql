SELECT p.department, CAST(count(*) AS BIGINT) AS lines, CAST(count(f.reordered) AS BIGINT) AS flagged_lines,
       CAST(count(*) FILTER (WHERE f.reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(count(*) FILTER (WHERE f.reordered = 1) AS DOUBLE) / NULLIF(CAST(count(f.reordered) AS DOUBLE), 0) AS reorder_rate
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.department ORDER BY p.department
