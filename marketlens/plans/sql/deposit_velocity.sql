SELECT user_id, CAST(make_timestamp(created_ms * 1000) AS DATE) AS day, count(*) AS deposits,
  CAST(sum(CAST(principal_e8 AS DECIMAL(38, 0))) / 100000000 AS DECIMAL(28, 8)) AS amount,
  count(DISTINCT currency) AS currencies
FROM payments WHERE type IN (1, 2, 3, 4, 5, 6, 21) AND principal_e8 > 0 GROUP BY 1, 2
