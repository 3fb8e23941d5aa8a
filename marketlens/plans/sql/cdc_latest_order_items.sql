WITH r AS (
  SELECT after.order_item_id, after.order_id, after.product_line_id, after.quantity, after.status, after.return_reason,
         after.updated_at, insert_time, op
  FROM order_item_log WHERE after IS NOT NULL AND after.order_item_id IS NOT NULL)
SELECT order_item_id, order_id, product_line_id, quantity, status, return_reason, updated_at, insert_time FROM r
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC NULLS LAST, insert_time DESC,
                           CASE WHEN op = 'u' THEN 1 ELSE 0 END DESC) = 1
