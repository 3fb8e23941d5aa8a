WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
order_lines AS (
  SELECT h.order_id * 100 + it.line_no AS order_item_id, h.order_id, it.line_no, h.customer_id, h.placed_at,
         CAST(h.placed_at AS DATE) AS order_day, lower(trim(h.auth_status)) AS auth_norm, h.channel,
         h.is_returned, h.is_cancelled, h.has_voucher, h.is_test, it.product_line_id, it.seller_id,
         it.seller_type, it.quantity, it.unit_price, it.sales, lower(trim(it.status)) AS status_norm
  FROM order_heads h, unnest(h.items) AS t(it)
),
vs AS (SELECT * FROM order_lines WHERE auth_norm = 'authorised' AND status_norm = 'shipped'
    AND NOT coalesce(is_returned, false) AND NOT coalesce(is_cancelled, false)
    AND NOT coalesce(has_voucher, false) AND NOT coalesce(is_test, false)
    AND customer_id IS NOT NULL AND sales IS NOT NULL),
hist AS (SELECT customer_id AS user_id, count(DISTINCT order_id) AS orders_before, sum(sales) AS value_before,
         max(CAST(placed_at AS DATE)) AS last_day FROM vs WHERE placed_at < TIMESTAMP '2024-10-01' GROUP BY 1),
act AS (SELECT DISTINCT customer_id AS user_id FROM vs WHERE placed_at >= TIMESTAMP '2024-10-01' AND placed_at < TIMESTAMP '2025-01-01'),
f AS (SELECT s.user_id, CAST(coalesce(h.orders_before, 0) AS BIGINT) AS orders_before, coalesce(h.value_before, 0) AS value_before,
        CAST(date_diff('day', h.last_day, DATE '2024-10-01') AS INTEGER) AS days_since_last,
        coalesce(lower(trim(s.channel)) = 'organic', false) AS is_organic,
        coalesce(lower(trim(s.channel)) = 'paid_search', false) AS is_paid_search,
        coalesce(lower(trim(s.channel)) = 'social', false) AS is_social,
        coalesce(lower(trim(s.channel)) = 'referral', false) AS is_referral,
        CASE WHEN a.user_id IS NULL THEN 1 ELSE 0 END AS label
      FROM signups s LEFT JOIN hist h USING (user_id) LEFT JOIN act a USING (user_id)
      WHERE s.signup_at < TIMESTAMP '2024-10-01')
SELECT user_id, orders_before, value_before, days_since_last,
  (orders_before - avg(orders_before) OVER ()) / stddev_pop(orders_before) OVER () AS z_orders,
  (value_before - avg(value_before) OVER ()) / stddev_pop(value_before) OVER () AS z_value,
  is_organic, is_paid_search, is_social, is_referral, CAST(label AS INTEGER) AS label FROM f
