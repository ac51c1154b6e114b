SELECT CAST(avg(items) AS DOUBLE) AS avg_basket_size FROM baskets
