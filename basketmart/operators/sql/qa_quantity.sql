SELECT CAST(min(quantity) AS INTEGER) AS min_q, CAST(max(quantity) AS INTEGER) AS max_q,
       CAST(avg(quantity) AS DOUBLE) AS avg_q FROM fact
