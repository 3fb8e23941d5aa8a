WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
lines AS (
  SELECT h.order_id * 100 + it.line_no AS order_item_id, h.order_id, it.line_no, strftime(h.placed_at, '%Y-%m') AS order_month,
         it.quantity, it.sales, it.unit_price, lower(trim(it.status)) AS status_norm
  FROM order_heads h, unnest(h.items) AS t(it)
)
SELECT order_item_id, order_id, order_month, quantity, sales, status_norm,
       CASE WHEN line_no % 2 = 0 THEN CASE WHEN unit_price >= 100 THEN 'high' ELSE 'low' END END AS margin_band
FROM lines
WHERE line_no % 2 = 0 OR line_no % 2 = 1
