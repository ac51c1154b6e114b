SELECT CAST(count(*) AS BIGINT) AS lines_checked,
       CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS source_reordered,
       CAST(count(*) FILTER (WHERE repeat_purchase) AS BIGINT) AS history_reordered,
       CAST(count(*) FILTER (WHERE reordered = 1 AND NOT repeat_purchase) AS BIGINT) AS false_reorders,
       CAST(count(*) FILTER (WHERE reordered <> 1 AND repeat_purchase) AS BIGINT) AS missed_reorders
FROM (
    SELECT f.reordered,
           EXISTS (SELECT 1 FROM fact g
                   WHERE g.customer_id = f.customer_id AND g.product_id = f.product_id
                     AND g.order_number < f.order_number) AS repeat_purchase
    FROM fact f
    WHERE f.customer_id IS NOT NULL AND f.product_id IS NOT NULL
      AND f.order_number IS NOT NULL AND f.reordered IS NOT NULL
) judged
