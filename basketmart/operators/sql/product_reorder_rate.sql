SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(reordered) AS BIGINT) AS flagged_lines,
       CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(count(*) FILTER (WHERE reordered = 1) AS DOUBLE) / NULLIF(CAST(count(reordered) AS DOUBLE), 0) AS reorder_rate
FROM fact WHERE product_id IS NOT NULL GROUP BY product_id
