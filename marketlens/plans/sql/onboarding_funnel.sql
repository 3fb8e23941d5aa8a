WITH u AS (
  SELECT strftime(signup_at, '%Y-%m') AS month,
    (epoch_us(email_verified_at) - epoch_us(signup_at)) / 60000000.0 AS em,
    (epoch_us(phone_verified_at) - epoch_us(signup_at)) / 60000000.0 AS pm,
    (epoch_us(identity_verified_at) - epoch_us(signup_at)) / 60000000.0 AS im
  FROM signups)
SELECT month, count(*) AS signups,
  count(*) FILTER (WHERE em >= 0 AND em < 7 * 1440) / count(*) AS email_share,
  count(*) FILTER (WHERE pm >= 0 AND pm < 7 * 1440) / count(*) AS phone_share,
  count(*) FILTER (WHERE im >= 0 AND im < 7 * 1440) / count(*) AS identity_share,
  quantile_cont(em, 0.5) FILTER (WHERE em >= 0 AND em < 6 * 1440) AS median_email_minutes,
  quantile_cont(em, 0.25) FILTER (WHERE em >= 0 AND em < 6 * 1440) AS q1_email_minutes
FROM u GROUP BY 1
