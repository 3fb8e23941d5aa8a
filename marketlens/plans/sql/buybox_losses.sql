WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, payload
  FROM page_impressions
  WHERE event_name = 'buybox_impression'
    AND payload.event_timestamp >= 1735596000000 AND payload.event_timestamp < 1735603200000
),
q AS (
  SELECT event_id, epoch_ms(payload.event_timestamp) AS event_time, payload.data.product AS p,
         list_filter(payload.data.products,
                     lambda o: o.market_place_listing = false AND o.product_line_id = payload.data.product.product_line_id) AS r
  FROM e
  WHERE payload.data.product.market_place_listing = true
),
rows AS (
  SELECT event_id, event_time, p.product_line_id, p.seller_id AS winner_seller_id, p.purchase_price AS winner_price,
         p.in_stock AS winner_in_stock, list_min(list_transform(r, lambda o: o.purchase_price)) AS retail_price,
         coalesce(list_bool_or(list_transform(r, lambda o: coalesce(o.in_stock, false))), false) AS retail_in_stock
  FROM q WHERE len(r) > 0
)
SELECT product_line_id, event_time, winner_seller_id, winner_price, winner_in_stock, retail_price, retail_in_stock,
       count(*) OVER (PARTITION BY product_line_id) AS events
FROM rows
QUALIFY row_number() OVER (PARTITION BY product_line_id ORDER BY event_time DESC, event_id) = 1
