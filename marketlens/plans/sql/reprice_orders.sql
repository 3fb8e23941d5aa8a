WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
lines AS (
  SELECT h.order_id, h.placed_at, h.has_voucher, it.product_line_id, it.seller_type, it.quantity, it.sales
  FROM order_heads h, unnest(h.items) AS t(it)
  WHERE lower(trim(h.auth_status)) = 'authorised' AND NOT coalesce(h.is_test, false)
),
costs AS (SELECT product_line_id, any_value(cost_price) AS cost_price FROM product_lines GROUP BY product_line_id),
per_order AS (
  SELECT l.order_id, min(l.placed_at) AS placed_at, max(coalesce(l.has_voucher, false)) AS has_voucher,
         sum(coalesce(l.sales, 0.0)) AS order_value,
         sum(CASE WHEN l.seller_type = 'marketplace' THEN coalesce(l.sales, 0.0) ELSE 0.0 END) AS marketplace_sales,
         sum(CASE WHEN l.seller_type = 'marketplace' THEN 0.0
                  ELSE coalesce(l.sales, 0.0) - coalesce(c.cost_price * l.quantity, 0.0) END) AS retail_margin
  FROM lines l LEFT JOIN costs c USING (product_line_id)
  GROUP BY l.order_id
),
policies(policy, commission_rate, voucher_rate) AS (VALUES ('current', 0.15, 0.10), ('proposed', 0.30, 0.06)),
priced AS (
  SELECT o.*, p.policy, CAST(p.commission_rate AS DOUBLE) AS commission_rate, CAST(p.voucher_rate AS DOUBLE) AS voucher_rate,
         CASE WHEN o.has_voucher THEN o.order_value * p.voucher_rate ELSE 0.0 END AS discount
  FROM per_order o, policies p
)
SELECT order_id, strftime(placed_at, '%Y-%m') AS month, policy, commission_rate, voucher_rate, order_value,
       discount, marketplace_sales * commission_rate + retail_margin - 45.0 - order_value * 0.029 - discount AS profit
FROM priced
