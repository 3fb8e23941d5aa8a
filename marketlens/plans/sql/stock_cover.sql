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
stock AS (
  SELECT snapshot_date, product_line_id, CAST(coalesce(sum(qty_on_hand) FILTER (WHERE qty_on_hand > 0), 0) AS BIGINT) AS on_hand
  FROM stock_snapshots GROUP BY ALL
),
sold AS (
  SELECT s.*, CAST(coalesce(sum(v.quantity), 0) AS BIGINT) AS units_28
  FROM stock s LEFT JOIN valid_sales v ON v.product_line_id = s.product_line_id
    AND v.order_day >= s.snapshot_date - 28 AND v.order_day < s.snapshot_date
  GROUP BY ALL
)
SELECT *, CASE WHEN units_28 <> 0 THEN on_hand / (units_28 / 28.0) END AS cover_days FROM sold
