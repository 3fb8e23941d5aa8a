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
impressions AS (
  SELECT DISTINCT ON (event_id)
         event_id, epoch_ms(payload.event_timestamp) AS event_time, CAST(epoch_ms(payload.event_timestamp) AS DATE) AS event_day,
         log_time, user_id, session_id, event_name, app, url,
         payload.data.product.product_line_id AS product_line_id, payload.data.product.seller_id AS seller_id,
         payload.data.product.purchase_price AS purchase_price, payload.data.product.in_stock AS in_stock,
         payload.data.product.market_place_listing AS market_place_listing,
         CAST(coalesce(len(payload.data.products), 0) AS INTEGER) AS n_offers
  FROM page_impressions
  WHERE payload IS NOT NULL AND payload.event_timestamp IS NOT NULL
    AND app IN ('web', 'android', 'ios')
    AND lower(coalesce(user_agent, '')) NOT LIKE '%bot%'
    AND lower(coalesce(user_agent, '')) NOT LIKE '%crawler%'
    AND lower(coalesce(user_agent, '')) NOT LIKE '%python-requests%'
  ORDER BY event_id
),
views AS (
  SELECT user_id, strftime(event_time, '%Y-%m') AS month, min(event_time) AS t
  FROM impressions WHERE event_name = 'product_view' AND user_id IS NOT NULL GROUP BY ALL
),
users AS (
  SELECT v.month, lower(trim(s.channel)) AS channel,
         EXISTS (SELECT 1 FROM impressions i WHERE i.user_id = v.user_id AND i.event_name = 'add_to_cart'
                 AND i.event_time >= v.t AND i.event_time < v.t + INTERVAL 7 DAYS) AS carted,
         EXISTS (SELECT 1 FROM valid_sales o WHERE o.customer_id = v.user_id
                 AND o.placed_at >= v.t AND o.placed_at < v.t + INTERVAL 7 DAYS) AS bought
  FROM views v LEFT JOIN signups s USING (user_id)
)
SELECT month, channel, count(*) AS viewers, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE bought) AS buyers, count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM users GROUP BY month, channel
