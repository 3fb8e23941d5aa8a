WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
order_lines AS (
  SELECT h.order_id * 100 + it.line_no AS order_item_id, h.order_id, it.line_no, h.customer_id, h.placed_at,
         CAST(h.placed_at AS DATE) AS order_day, lower(trim(h.auth_status)) AS auth_norm, h.channel,
         h.is_returned, h.is_cancelled, h.has_voucher, h.is_test, it.product_line_id, it.seller_id,
         it.seller_type, it.quantity, it.unit_price, it.sales, lower(trim(it.status)) AS status_norm
  FROM order_heads h, unnest(h.items) AS t(it)
)
SELECT * FROM order_lines
