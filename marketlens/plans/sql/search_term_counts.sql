WITH s AS (
  SELECT strftime(log_time, '%Y-%m') AS month, trim(regexp_replace(lower(search_term), '\s+', ' ', 'g')) AS term, user_id
  FROM page_impressions WHERE event_name = 'search' AND search_term IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_time) = 1),
per AS (SELECT month, term, count(*) AS searches, count(DISTINCT user_id) AS users FROM s GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY searches DESC, term) AS INTEGER) AS rank FROM per)
SELECT month, rank, term, searches, users FROM r WHERE rank <= 50
