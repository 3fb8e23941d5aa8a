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
firsts AS (SELECT customer_id, min(placed_at) AS f FROM valid_sales GROUP BY 1),
tagged AS (SELECT v.*, strftime(f.f, '%Y-%m') AS cohort,
           CAST((year(v.placed_at) * 12 + month(v.placed_at)) - (year(f.f) * 12 + month(f.f)) AS INTEGER) AS months_since
           FROM valid_sales v JOIN firsts f USING (customer_id)),
grid AS (SELECT cohort, months_since, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
         sum(value) AS sales, CAST(sum(quantity) AS BIGINT) AS units FROM tagged GROUP BY 1, 2)
SELECT g.cohort, g.months_since, g.customers, g.orders, g.sales, g.units,
       g.customers / b.customers AS retention, g.orders / g.customers AS orders_per_customer,
       g.units / g.orders AS units_per_order, CASE WHEN g.units <> 0 THEN g.sales / g.units END AS sales_per_unit
FROM grid g LEFT JOIN (SELECT cohort, customers FROM grid WHERE months_since = 0) b USING (cohort)
