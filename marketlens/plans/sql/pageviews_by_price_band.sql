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
prod AS (SELECT DISTINCT ON (product_line_id) product_line_id, division, department FROM product_lines)
SELECT event_day, p.division, p.department,
  CASE WHEN market_place_listing THEN 'marketplace' WHEN NOT market_place_listing THEN 'retail' END AS seller_type,
  CASE WHEN purchase_price > 0 AND purchase_price <= 100 THEN '0-100' WHEN purchase_price > 100 AND purchase_price <= 250 THEN '100-250'
       WHEN purchase_price > 250 AND purchase_price <= 500 THEN '250-500' WHEN purchase_price > 500 AND purchase_price <= 1000 THEN '500-1000'
       WHEN purchase_price > 1000 THEN '1000+' END AS price_band,
  count(*) AS views, count(DISTINCT i.product_line_id) AS products
FROM impressions i LEFT JOIN prod p USING (product_line_id)
WHERE event_name = 'product_view' AND i.product_line_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
