WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
order_lines AS (
  SELECT h.order_id * 100 + it.line_no AS order_item_id, h.order_id, it.line_no, h.customer_id, h.placed_at,
         CAST(h.placed_at AS DATE) AS order_day, lower(trim(h.auth_status)) AS auth_norm, h.channel,
         h.is_returned, h.is_cancelled, h.has_voucher, h.is_test, it.product_line_id, it.seller_id,
         it.seller_type, it.quantity, it.unit_price, it.sales, lower(trim(it.status)) AS status_norm
  FROM order_heads h, unnest(h.items) AS t(it)
),
prod AS (SELECT DISTINCT ON (product_line_id) product_line_id, department FROM product_lines),
l AS (SELECT o.order_item_id, p.department, o.unit_price FROM order_lines o LEFT JOIN prod p USING (product_line_id)),
q AS (SELECT department, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3 FROM l GROUP BY 1)
SELECT l.order_item_id, l.department, l.unit_price, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  l.unit_price < q1 - 1.5 * (q3 - q1) OR l.unit_price > q3 + 1.5 * (q3 - q1) AS outlier
FROM l LEFT JOIN q ON l.department IS NOT DISTINCT FROM q.department
