SELECT CAST(CASE WHEN count(*) = 0 THEN NULL
                 ELSE CAST((200 * sum(items) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100 END
            AS DECIMAL(10,2)) AS avg_basket_size
FROM baskets
