WITH order_heads AS (SELECT DISTINCT * FROM shop_orders),
lines AS (
  SELECT h.order_id * 100 + it.line_no AS order_item_id, it.seller_id, strftime(h.placed_at, '%Y-%m') AS month,
         lower(trim(it.status)) AS status_norm, it.quantity, it.sales
  FROM order_heads h, unnest(h.items) AS t(it)
  WHERE it.seller_type = 'marketplace' AND lower(trim(h.auth_status)) = 'authorised'
    AND NOT coalesce(h.is_test, false) AND NOT coalesce(h.is_cancelled, false)
),
fees AS (
  SELECT order_item_id, seller_id, month, 'commission' AS fee_type,
         CASE WHEN status_norm = 'shipped' THEN coalesce(sales, 0.0) * 0.15 END AS amount FROM lines
  UNION ALL
  SELECT order_item_id, seller_id, month, 'fulfilment', CAST(coalesce(quantity, 0) * 12.0 AS DOUBLE) FROM lines
  WHERE status_norm IS DISTINCT FROM 'cancelled'
  UNION ALL
  SELECT order_item_id, seller_id, month, 'returns_handling', CASE WHEN status_norm = 'returned' THEN 25.0 END FROM lines
)
SELECT seller_id, fee_type, count(*) AS lines, sum(amount) AS amount
FROM fees
WHERE amount IS NOT NULL AND amount != 0 AND month = '2024-12'
GROUP BY 1, 2
