WITH b AS (SELECT CAST(min(placed_at) AS DATE) AS a, CAST(max(placed_at) AS DATE) AS z FROM shop_orders),
d AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS date_key, CAST(year(day) AS INTEGER) AS year,
  CAST(quarter(day) AS INTEGER) AS quarter, CAST(month(day) AS INTEGER) AS month, CAST(day(day) AS INTEGER) AS day_of_month,
  CAST(weekofyear(day) AS INTEGER) AS iso_week, CAST(isodow(day) - 1 AS INTEGER) AS day_of_week, isodow(day) >= 6 AS is_weekend,
  CAST(year(day + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, day(day) = 1 AS month_start, day = last_day(day) AS month_end
FROM d
