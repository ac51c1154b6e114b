, cat AS (
    SELECT DISTINCT product_id, product_name FROM products
), norm AS (
    SELECT product_id, product_name,
           lower(regexp_replace(product_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS normalized_name
    FROM cat
)
SELECT normalized_name, CAST(count(DISTINCT product_id) AS BIGINT) AS product_count,
       CAST(count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS spellings
FROM norm GROUP BY normalized_name
HAVING normalized_name IS NULL OR normalized_name = '' OR count(DISTINCT product_id) >= 2
ORDER BY normalized_name NULLS FIRST
