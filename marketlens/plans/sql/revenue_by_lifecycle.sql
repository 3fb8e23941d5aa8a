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
cm AS (SELECT customer_id, strftime(placed_at, '%Y-%m') AS month, year(placed_at) * 12 + month(placed_at) AS mi,
       sum(value) AS rev FROM valid_sales GROUP BY 1, 2, 3),
st AS (SELECT *, lag(mi) OVER (PARTITION BY customer_id ORDER BY mi) AS prev FROM cm)
SELECT month, sum(rev) AS revenue,
  sum(CASE WHEN prev IS NULL THEN rev ELSE 0 END) / sum(rev) AS new_share,
  sum(CASE WHEN prev < mi - 1 THEN rev ELSE 0 END) / sum(rev) AS reactivated_share
FROM st GROUP BY 1
