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
prod AS (SELECT DISTINCT ON (product_line_id) product_line_id, division FROM product_lines),
daily AS (SELECT p.division, CAST(placed_at AS DATE) AS day, sum(value) AS value, count(DISTINCT order_id) AS orders
          FROM valid_sales v LEFT JOIN prod p USING (product_line_id) GROUP BY 1, 2),
spine AS (SELECT k.division, CAST(unnest(generate_series(b.a, b.z, INTERVAL 1 DAY)) AS DATE) AS day
          FROM (SELECT DISTINCT division FROM daily) k, (SELECT min(day) AS a, max(day) AS z FROM daily) b),
resampled AS (SELECT s.division, s.day, coalesce(d.value, 0) AS value, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders
              FROM spine s LEFT JOIN daily d ON s.division IS NOT DISTINCT FROM d.division AND s.day = d.day)
SELECT * FROM resampled
