WITH real_events AS (
  SELECT * FROM page_impressions
  WHERE app IN ('web', 'android', 'ios')
    AND lower(coalesce(user_agent, '')) NOT LIKE '%bot%'
    AND lower(coalesce(user_agent, '')) NOT LIKE '%crawler%'
    AND lower(coalesce(user_agent, '')) NOT LIKE '%python-requests%'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_time) = 1
),
impressions AS (
  SELECT event_id, make_timestamp(payload.event_timestamp * 1000) AS event_time,
         CAST(make_timestamp(payload.event_timestamp * 1000) AS DATE) AS event_day, log_time, user_id, session_id,
         event_name, app, url, payload.data.product.product_line_id AS product_line_id,
         payload.data.product.seller_id AS seller_id, payload.data.product.purchase_price AS purchase_price,
         payload.data.product.in_stock AS in_stock, payload.data.product.market_place_listing AS market_place_listing,
         coalesce(len(payload.data.products), 0) AS n_offers
  FROM real_events WHERE payload IS NOT NULL AND payload.event_timestamp IS NOT NULL
),
obs AS (SELECT event_day, product_line_id, seller_id, arg_max(purchase_price, (event_time, purchase_price)) AS last_price
        FROM impressions WHERE product_line_id IS NOT NULL AND purchase_price IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT event_day, product_line_id, seller_id, lag(last_price) OVER (PARTITION BY product_line_id, seller_id ORDER BY event_day) AS old_price,
      last_price AS new_price FROM obs)
SELECT *, (old_price - new_price) / old_price * 100 AS drop_pct FROM d
WHERE old_price > 0 AND (old_price - new_price) / old_price * 100 > 5
