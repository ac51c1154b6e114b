SELECT days_since_prior_order, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM headers) AS share
FROM headers GROUP BY days_since_prior_order ORDER BY days_since_prior_order NULLS FIRST
