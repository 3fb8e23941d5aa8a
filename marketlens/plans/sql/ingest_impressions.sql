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
