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
d AS (SELECT customer_id, CAST(placed_at AS DATE) AS day, sum(value) AS v FROM valid_sales GROUP BY 1, 2),
f AS (SELECT customer_id, min(day) AS first_day FROM d GROUP BY 1),
spine AS (SELECT f.customer_id, f.first_day, o.off FROM f, range(0, 91) AS o(off)
          WHERE f.first_day + CAST(o.off AS INTEGER) < DATE '2025-01-01'),
cum AS (SELECT s.customer_id, s.first_day, s.off,
        (SELECT coalesce(sum(d.v), 0) FROM d WHERE d.customer_id = s.customer_id AND d.day <= s.first_day + CAST(s.off AS INTEGER)) AS c
        FROM spine s)
SELECT strftime(first_day, '%Y-%m') AS cohort, CAST(off AS INTEGER) AS day_offset, count(*) AS users, avg(c) AS arpu
FROM cum GROUP BY 1, 2
