WITH versions AS (
  SELECT DISTINCT ON (after.order_item_id, after.updated_at) after.order_item_id AS order_item_id,
         after.updated_at AS valid_from, after.quantity AS quantity, lower(trim(after.status)) AS status_norm
  FROM order_item_log
  WHERE after IS NOT NULL AND after.order_item_id IS NOT NULL AND after.updated_at IS NOT NULL
  ORDER BY after.order_item_id, after.updated_at, insert_time DESC, op DESC
)
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version_no, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY order_item_id ORDER BY valid_from)
