WITH s AS (
  SELECT subscription_id, CAST(coalesce(ended_on, DATE '2025-01-01') - started_on AS INTEGER) AS length_days, total_billed
  FROM subscriptions
),
q AS (
  SELECT quantile_cont(CAST(length_days AS DOUBLE), [0.25, 0.5, 0.75]) AS l, quantile_cont(total_billed, [0.25, 0.5, 0.75]) AS b
  FROM s
),
scored AS (
  SELECT s.*, CAST(1 + len(list_filter(l, lambda x: length_days > x)) AS INTEGER) AS length_score,
         CAST(1 + len(list_filter(b, lambda x: total_billed > x)) AS INTEGER) AS billing_score
  FROM s, q
)
SELECT *, CASE WHEN length_score >= 3 AND billing_score >= 3 THEN 'top' WHEN length_score >= 3 THEN 'top_less_billed'
               WHEN billing_score >= 3 THEN 'needs_attention' ELSE 'underperforming' END AS segment
FROM scored
