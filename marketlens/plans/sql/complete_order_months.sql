WITH days AS (SELECT CAST(placed_at AS DATE) AS d FROM shop_orders WHERE placed_at IS NOT NULL)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(DISTINCT d) AS days_seen,
       CAST(dayofmonth(last_day(min(d))) AS INTEGER) AS days_in_month
FROM days
GROUP BY 1
HAVING count(DISTINCT d) = dayofmonth(last_day(min(d)))
