WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
lines AS (
  SELECT h.order_id, h.placed_at, h.has_voucher, it.product_line_id, it.seller_type, it.quantity, it.sales
  FROM order_heads h, unnest(h.items) AS t(it)
  WHERE lower(trim(h.auth_status)) = 'authorised' AND NOT coalesce(h.is_test, false)
),
costs AS (SELECT product_line_id, any_value(cost_price) AS cost_price FROM product_lines GROUP BY product_line_id),
per_order AS (
  SELECT l.order_id, min(l.placed_at) AS placed_at, bool_or(coalesce(l.has_voucher, false)) AS has_voucher,
         sum(coalesce(l.sales, 0.0)) AS order_value,
         sum(CASE WHEN l.seller_type = 'marketplace' THEN coalesce(l.sales, 0.0) * 0.15
                  ELSE coalesce(l.sales, 0.0) - coalesce(c.cost_price * l.quantity, 0.0) END) AS gross_income
  FROM lines l LEFT JOIN costs c USING (product_line_id)
  GROUP BY l.order_id
),
costed AS (
  SELECT order_id, strftime(placed_at, '%Y-%m') AS month, order_value, gross_income, 45.0 AS delivery_cost,
         order_value * 0.029 AS processing_cost,
         CASE WHEN has_voucher THEN order_value * 0.10 ELSE 0.0 END AS discount
  FROM per_order
)
SELECT *, gross_income - delivery_cost - processing_cost - discount AS profit,
       gross_income - delivery_cost - processing_cost - discount > 0 AS profitable
FROM costed
