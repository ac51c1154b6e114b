SELECT CAST(min(items) AS BIGINT) AS min_items,
       CAST(quantile_cont(items, 0.5) AS DOUBLE) AS p50_items,
       CAST(quantile_cont(items, 0.9) AS DOUBLE) AS p90_items,
       CAST(quantile_cont(items, 0.99) AS DOUBLE) AS p99_items,
       CAST(max(items) AS BIGINT) AS max_items
FROM baskets
