WITH auth AS (SELECT customer_id AS user_id, placed_at FROM shop_orders WHERE lower(trim(auth_status)) = 'authorised'),
firsts AS (SELECT s.user_id, min(a.placed_at) AS f FROM signups s JOIN auth a ON a.user_id = s.user_id AND a.placed_at >= s.signup_at GROUP BY 1),
d AS (SELECT lower(trim(s.channel)) AS channel,
        CAST(floor((epoch_us(coalesce(f.f, TIMESTAMP '2025-01-01')) - epoch_us(s.signup_at)) / 86400000000.0) AS INTEGER) AS duration,
        f.f IS NOT NULL AS observed FROM signups s LEFT JOIN firsts f USING (user_id)),
per AS (SELECT channel, duration, count(*) AS n_all, count(*) FILTER (WHERE observed) AS events FROM d GROUP BY 1, 2),
risk AS (SELECT *, sum(n_all) OVER (PARTITION BY channel ORDER BY duration DESC) AS at_risk FROM per)
SELECT channel, duration, CAST(at_risk AS BIGINT) AS at_risk, events,
  CASE WHEN max(CASE WHEN events = at_risk THEN 1 ELSE 0 END) OVER w = 1 THEN 0.0
       ELSE exp(sum(CASE WHEN events = at_risk THEN 0.0 ELSE ln(1 - events / at_risk) END) OVER w) END AS survival,
  sum(events / at_risk) OVER w AS cumulative_hazard
FROM risk WHERE events > 0
WINDOW w AS (PARTITION BY channel ORDER BY duration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
