WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
order_lines AS (
  SELECT h.order_id * 100 + it.line_no AS order_item_id, h.order_id, it.line_no, h.customer_id, h.placed_at,
         CAST(h.placed_at AS DATE) AS order_day, lower(trim(h.auth_status)) AS auth_norm, h.channel,
         h.is_returned, h.is_cancelled, h.has_voucher, h.is_test, it.product_line_id, it.seller_id,
         it.seller_type, it.quantity, it.unit_price, it.sales, lower(trim(it.status)) AS status_norm
  FROM order_heads h, unnest(h.items) AS t(it)
),
sold AS (
  SELECT strftime(placed_at, '%Y-%m') AS month, seller_id, count(*) AS lines, coalesce(sum(sales), 0) AS sales,
         count(*) FILTER (status_norm = 'cancelled' OR is_cancelled) AS cancelled, count(*) FILTER (status_norm = 'returned' OR is_returned) AS returned
  FROM order_lines WHERE auth_norm = 'authorised' AND NOT coalesce(is_test, false) AND seller_id IS NOT NULL GROUP BY 1, 2
),
shown AS (
  SELECT DISTINCT event_id, strftime(make_timestamp(payload.event_timestamp * 1000), '%Y-%m') AS month, payload.data.product.seller_id AS winner,
         list_transform(payload.data.products, lambda p: p.seller_id) AS rivals
  FROM page_impressions
  WHERE event_name = 'buybox_impression' AND app IN ('web', 'android', 'ios')
    AND NOT regexp_matches(lower(user_agent), 'bot|crawler|python-requests')
),
offers AS (SELECT DISTINCT event_id, month, winner, unnest(list_append(coalesce(rivals, []), winner)) AS seller_id FROM shown),
featured AS (
  SELECT month, seller_id, count(*) FILTER (winner = seller_id) AS featured, count(*) AS offered FROM offers WHERE seller_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.month, f.month) AS month, coalesce(s.seller_id, f.seller_id) AS seller_id, coalesce(lines, 0) AS lines, coalesce(sales, 0) AS sales,
       coalesce(cancelled, 0) AS cancelled, coalesce(returned, 0) AS returned, coalesce(featured, 0) AS featured, coalesce(offered, 0) AS offered,
       featured / nullif(offered, 0) AS win_share
FROM sold s FULL JOIN featured f ON s.month = f.month AND s.seller_id = f.seller_id
