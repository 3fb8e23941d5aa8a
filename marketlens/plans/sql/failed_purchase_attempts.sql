WITH dep AS (SELECT DISTINCT user_id FROM payments WHERE type IN (1, 2, 3, 4, 5, 6, 21) AND principal_e8 > 0 AND status = 2),
buyers AS (SELECT DISTINCT customer_id AS user_id FROM shop_orders WHERE lower(trim(auth_status)) = 'authorised' AND customer_id IS NOT NULL),
never AS (SELECT user_id FROM dep WHERE user_id NOT IN (SELECT user_id FROM buyers)),
reasons AS (SELECT DISTINCT ON (lookup_enum) lookup_enum, lookup_name FROM lookups WHERE lookup_type = 'status_reason_description')
SELECT strftime(make_timestamp(p.created_ms * 1000), '%Y-%m') AS month, r.lookup_name AS reason,
  count(DISTINCT p.user_id) AS users, count(*) / count(DISTINCT p.user_id) AS attempts_per_user,
  avg(p.principal_e8 / 1e8) AS mean_amount
FROM payments p JOIN never n USING (user_id) LEFT JOIN reasons r ON r.lookup_enum = p.status_reason
WHERE p.status = 3 GROUP BY 1, 2
