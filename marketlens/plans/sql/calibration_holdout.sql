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
d AS (SELECT DISTINCT customer_id, CAST(placed_at AS DATE) AS day FROM valid_sales),
a AS (SELECT customer_id, count(*) FILTER (WHERE day < DATE '2024-10-01') AS nb,
      min(day) FILTER (WHERE day < DATE '2024-10-01') AS f, max(day) FILTER (WHERE day < DATE '2024-10-01') AS l,
      count(*) FILTER (WHERE day >= DATE '2024-10-01' AND day < DATE '2025-01-01') AS h FROM d GROUP BY 1)
SELECT customer_id, CAST(nb - 1 AS BIGINT) AS frequency_cal, CAST(date_diff('day', f, l) AS INTEGER) AS recency_cal,
       CAST(date_diff('day', f, DATE '2024-10-01') AS INTEGER) AS t_cal, CAST(h AS BIGINT) AS frequency_holdout,
       CAST(date_diff('day', DATE '2024-10-01', DATE '2025-01-01') AS INTEGER) AS duration_holdout
FROM a WHERE nb > 0
