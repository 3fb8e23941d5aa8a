WITH user_keys AS (SELECT DISTINCT user_id AS k FROM signups WHERE user_id IS NOT NULL),
product_keys AS (SELECT DISTINCT product_line_id AS k FROM product_lines WHERE product_line_id IS NOT NULL)
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'duplicate_key' AS kind, count(*) AS rows,
       count(*) - count(DISTINCT order_id) - count(*) FILTER (WHERE order_id IS NULL) AS violations FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'order_id', 'null_key', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL
SELECT 'page_impressions' AS table_name, 'event_id' AS column_name, 'duplicate_key' AS kind, count(*) AS rows,
       count(*) - count(DISTINCT event_id) - count(*) FILTER (WHERE event_id IS NULL) AS violations FROM page_impressions
UNION ALL
SELECT 'page_impressions', 'event_id', 'null_key', count(*), count(*) FILTER (WHERE event_id IS NULL) FROM page_impressions
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, 'duplicate_key' AS kind, count(*) AS rows,
       count(*) - count(DISTINCT payment_id) - count(*) FILTER (WHERE payment_id IS NULL) AS violations FROM payments
UNION ALL
SELECT 'payments', 'payment_id', 'null_key', count(*), count(*) FILTER (WHERE payment_id IS NULL) FROM payments
UNION ALL
SELECT 'signups' AS table_name, 'user_id' AS column_name, 'duplicate_key' AS kind, count(*) AS rows,
       count(*) - count(DISTINCT user_id) - count(*) FILTER (WHERE user_id IS NULL) AS violations FROM signups
UNION ALL
SELECT 'signups', 'user_id', 'null_key', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM signups
UNION ALL
SELECT 'product_lines' AS table_name, 'product_line_id' AS column_name, 'duplicate_key' AS kind, count(*) AS rows,
       count(*) - count(DISTINCT product_line_id) - count(*) FILTER (WHERE product_line_id IS NULL) AS violations FROM product_lines
UNION ALL
SELECT 'product_lines', 'product_line_id', 'null_key', count(*), count(*) FILTER (WHERE product_line_id IS NULL) FROM product_lines
UNION ALL
SELECT 'delivery_stops' AS table_name, 'stop_id' AS column_name, 'duplicate_key' AS kind, count(*) AS rows,
       count(*) - count(DISTINCT stop_id) - count(*) FILTER (WHERE stop_id IS NULL) AS violations FROM delivery_stops
UNION ALL
SELECT 'delivery_stops', 'stop_id', 'null_key', count(*), count(*) FILTER (WHERE stop_id IS NULL) FROM delivery_stops
UNION ALL
SELECT 'shop_orders', 'customer_id', 'orphan', count(*), count(*) FILTER (WHERE s.v IS NOT NULL AND k.k IS NULL)
FROM (SELECT customer_id AS v FROM shop_orders) s LEFT JOIN user_keys k ON s.v = k.k
UNION ALL
SELECT 'payments', 'user_id', 'orphan', count(*), count(*) FILTER (WHERE s.v IS NOT NULL AND k.k IS NULL)
FROM (SELECT user_id AS v FROM payments) s LEFT JOIN user_keys k ON s.v = k.k
UNION ALL
SELECT 'delivery_stops', 'customer_id', 'orphan', count(*), count(*) FILTER (WHERE s.v IS NOT NULL AND k.k IS NULL)
FROM (SELECT customer_id AS v FROM delivery_stops) s LEFT JOIN user_keys k ON s.v = k.k
UNION ALL
SELECT 'shop_orders', 'items.product_line_id', 'orphan', count(*), count(*) FILTER (WHERE s.v IS NOT NULL AND k.k IS NULL)
FROM (SELECT it.product_line_id AS v FROM shop_orders, unnest(items) AS t(it)) s LEFT JOIN product_keys k ON s.v = k.k
UNION ALL
SELECT 'stock_snapshots', 'product_line_id', 'orphan', count(*), count(*) FILTER (WHERE s.v IS NOT NULL AND k.k IS NULL)
FROM (SELECT product_line_id AS v FROM stock_snapshots) s LEFT JOIN product_keys k ON s.v = k.k
UNION ALL
SELECT 'page_impressions', 'payload.data.product.product_line_id', 'orphan', count(*), count(*) FILTER (WHERE s.v IS NOT NULL AND k.k IS NULL)
FROM (SELECT payload.data.product.product_line_id AS v FROM page_impressions) s LEFT JOIN product_keys k ON s.v = k.k
