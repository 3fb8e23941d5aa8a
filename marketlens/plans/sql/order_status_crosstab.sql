WITH orders_once AS (SELECT DISTINCT * FROM shop_orders),
counts AS (
  SELECT channel, lower(trim(auth_status)) AS auth_status, count(*) AS "count"
  FROM orders_once
  GROUP BY 1, 2
)
SELECT channel, auth_status, "count", "count" / sum("count") OVER (PARTITION BY channel) AS row_share
FROM counts
