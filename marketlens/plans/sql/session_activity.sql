WITH real AS (
  SELECT user_id, event_name, make_timestamp(payload.event_timestamp * 1000) AS t FROM page_impressions
  WHERE app IN ('web', 'android', 'ios') AND lower(coalesce(user_agent, '')) NOT LIKE '%bot%'
    AND lower(coalesce(user_agent, '')) NOT LIKE '%crawler%' AND lower(coalesce(user_agent, '')) NOT LIKE '%python-requests%'
    AND user_id IS NOT NULL AND payload.event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_time) = 1),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM real WINDOW w AS (PARTITION BY user_id ORDER BY t)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
ss AS (SELECT user_id, sid, min(t) AS st, max(t) AS en, count(*) FILTER (WHERE event_name = 'add_to_cart') AS carts FROM s GROUP BY 1, 2)
SELECT CASE WHEN carts > 0 THEN 'buyer' ELSE 'browser' END AS activity,
  CASE WHEN isodow(st) IN (5, 6, 7) THEN 'weekend' ELSE 'weekday' END AS week_part, count(*) AS sessions,
  sum((epoch_us(en) - epoch_us(st)) / 60000000.0) AS total_minutes
FROM ss GROUP BY 1, 2
