WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
order_lines AS (
  SELECT h.order_id * 100 + it.line_no AS order_item_id, h.order_id, it.line_no, h.customer_id, h.placed_at,
         CAST(h.placed_at AS DATE) AS order_day, lower(trim(h.auth_status)) AS auth_norm, h.channel,
         h.is_returned, h.is_cancelled, h.has_voucher, h.is_test, it.product_line_id, it.seller_id,
         it.seller_type, it.quantity, it.unit_price, it.sales, lower(trim(it.status)) AS status_norm
  FROM order_heads h, unnest(h.items) AS t(it)
),
latest AS (
  WITH r AS (
    SELECT after.order_item_id, after.order_id, after.product_line_id, after.quantity, after.status, after.return_reason,
           after.updated_at, insert_time, op
    FROM order_item_log WHERE after IS NOT NULL AND after.order_item_id IS NOT NULL)
  SELECT order_item_id, order_id, product_line_id, quantity, status, return_reason, updated_at, insert_time FROM r
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC NULLS LAST, insert_time DESC,
                             CASE WHEN op = 'u' THEN 1 ELSE 0 END DESC) = 1
)
SELECT coalesce(o.order_item_id, l.order_item_id) AS order_item_id, o.order_item_id IS NOT NULL AS in_orders, l.order_item_id IS NOT NULL AS in_log,
       CASE WHEN o.order_item_id = l.order_item_id THEN o.product_line_id IS DISTINCT FROM l.product_line_id END AS product_differs,
       CASE WHEN o.order_item_id = l.order_item_id THEN o.quantity IS DISTINCT FROM l.quantity END AS quantity_differs,
       CASE WHEN o.order_item_id = l.order_item_id THEN o.status_norm IS DISTINCT FROM lower(trim(l.status)) END AS status_differs
FROM order_lines o FULL JOIN latest l ON o.order_item_id = l.order_item_id
WHERE o.order_item_id IS NULL OR l.order_item_id IS NULL OR o.product_line_id IS DISTINCT FROM l.product_line_id
   OR o.quantity IS DISTINCT FROM l.quantity OR o.status_norm IS DISTINCT FROM lower(trim(l.status))
