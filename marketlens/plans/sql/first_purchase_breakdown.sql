WITH buyers AS (
  SELECT DISTINCT customer_id AS user_id FROM shop_orders WHERE lower(trim(auth_status)) = 'authorised' AND customer_id IS NOT NULL)
SELECT b.user_id IS NOT NULL AS has_bought, upper(trim(s.country)) AS country, lower(trim(s.channel)) AS channel,
       count(DISTINCT s.user_id) AS users
FROM signups s LEFT JOIN buyers b USING (user_id)
WHERE s.identity_verified_at IS NOT NULL AND s.identity_verified_at >= s.signup_at
GROUP BY 1, 2, 3
