WITH marks AS (
  SELECT DISTINCT ON (currency, reference_at) * FROM fx_rates
  WHERE reference_at = time_bucket(INTERVAL 15 MINUTES, reference_at)
),
spine AS (
  SELECT currency, unnest(generate_series(min(reference_at), max(reference_at), INTERVAL 15 MINUTES)) AS reference_at
  FROM marks GROUP BY currency
)
SELECT s.currency, s.reference_at, m.average_price_per_usd AS rate, m.reference_at > s.reference_at AS is_filled
FROM spine s ASOF JOIN marks m ON s.currency = m.currency AND s.reference_at <= m.reference_at
