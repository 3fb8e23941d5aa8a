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
users AS (SELECT user_id, lower(trim(channel)) AS channel, strftime(signup_at, '%Y-%m') AS month, referred_by FROM signups),
entries AS (
  SELECT month, channel, CASE channel WHEN 'paid_search' THEN 12.0 WHEN 'social' THEN 7.0 ELSE 0 END AS cost, 1 AS signups, 0 AS buyers FROM users
  UNION ALL SELECT month, 'referral', 10, 0, 0 FROM users WHERE referred_by IS NOT NULL
  UNION ALL SELECT strftime(h.placed_at, '%Y-%m'), u.channel, 5, 0, 0 FROM order_heads h LEFT JOIN users u ON u.user_id = h.customer_id WHERE h.has_voucher
  UNION ALL SELECT strftime(f.first, '%Y-%m'), u.channel, 0, 0, 1
  FROM (SELECT customer_id, min(placed_at) AS first FROM valid_sales GROUP BY 1) f LEFT JOIN users u ON u.user_id = f.customer_id
)
SELECT month, channel, CAST(sum(cost) AS DOUBLE) AS cost_usd, sum(signups) AS signups, sum(buyers) AS new_buyers,
       CAST(sum(cost) AS DOUBLE) / nullif(sum(buyers), 0) AS cost_per_buyer
FROM entries GROUP BY month, channel
