WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND lower(trim(auth_status)) = 'authorised'),
a AS (SELECT customer_id,
  count(*) FILTER (WHERE placed_at >= TIMESTAMP '2025-01-01' - INTERVAL 30 DAY AND placed_at < TIMESTAMP '2025-01-01') AS recent,
  count(*) FILTER (WHERE placed_at >= TIMESTAMP '2025-01-01' - INTERVAL 60 DAY AND placed_at < TIMESTAMP '2025-01-01' - INTERVAL 30 DAY) AS prior
  FROM o GROUP BY 1)
SELECT customer_id, recent, prior, recent - prior AS change FROM a WHERE recent + prior > 0
