WITH order_heads AS (SELECT DISTINCT * FROM shop_orders)
SELECT h.order_id * 100 + it.line_no AS order_item_id, h.order_id, strftime(h.placed_at, '%Y-%m') AS order_month,
       it.quantity, it.sales, lower(trim(it.status)) AS status_norm
FROM order_heads h, unnest(h.items) AS t(it)
