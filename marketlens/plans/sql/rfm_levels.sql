WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
order_lines AS (
  SELECT h.order_id * 100 + it.line_no AS order_item_id, h.order_id, it.line_no, h.customer_id, h.placed_at,
         CAST(h.placed_at AS DATE) AS order_day, lower(trim(h.auth_status)) AS auth_norm, h.channel,
         h.is_returned, h.is_cancelled, h.has_voucher, h.is_test, it.product_line_id, it.seller_id,
         it.seller_type, it.quantity, it.unit_price, it.sales, lower(trim(it.status)) AS status_norm
  FROM order_heads h, unnest(h.items) AS t(it)
),
valid_sales AS (
  SELECT *, sales AS value FROM order_lines
  WHERE placed_at >= TIMESTAMP '2024-01-01' AND placed_at < TIMESTAMP '2025-01-01'
    AND auth_norm = 'authorised' AND status_norm = 'shipped'
    AND NOT coalesce(is_returned, false) AND NOT coalesce(is_cancelled, false)
    AND NOT coalesce(has_voucher, false) AND NOT coalesce(is_test, false)
    AND customer_id IS NOT NULL AND sales IS NOT NULL
),
rfmd AS (SELECT customer_id, CAST(date_diff('day', max(CAST(placed_at AS DATE)), DATE '2025-01-01') AS INTEGER) AS recency,
         count(DISTINCT order_id) AS frequency, sum(value) AS monetary,
         CAST(date_diff('day', min(CAST(placed_at AS DATE)), max(CAST(placed_at AS DATE))) AS INTEGER) AS duration
         FROM valid_sales GROUP BY 1),
q AS (SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r, quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m FROM rfmd),
s AS (SELECT customer_id,
  CAST(5 - CASE WHEN recency <= r[1] THEN 1 WHEN recency <= r[2] THEN 2 WHEN recency <= r[3] THEN 3 ELSE 4 END AS INTEGER) AS r_score,
  CAST(CASE WHEN frequency < 10 THEN 1 WHEN frequency <= 35 THEN 2 WHEN frequency <= 50 THEN 3 ELSE 4 END AS INTEGER) AS f_score,
  CAST(CASE WHEN monetary <= m[1] THEN 1 WHEN monetary <= m[2] THEN 2 WHEN monetary <= m[3] THEN 3 ELSE 4 END AS INTEGER) AS m_score
  FROM rfmd, q)
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS total,
  CASE WHEN r_score + f_score + m_score >= 9 THEN 'champion' WHEN r_score + f_score + m_score = 8 THEN 'loyal'
       WHEN r_score + f_score + m_score = 7 THEN 'potential' WHEN r_score + f_score + m_score = 6 THEN 'promising'
       WHEN r_score + f_score + m_score = 5 THEN 'needs_attention' WHEN r_score + f_score + m_score = 4 THEN 'at_risk'
       ELSE 'lost' END AS level FROM s
