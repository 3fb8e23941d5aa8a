WITH ev AS (
  SELECT user_id, CAST(log_time AS DATE) AS day FROM page_impressions WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_time) = 1),
firsts AS (SELECT user_id, min(day) AS cohort_day FROM ev GROUP BY 1),
grid AS (SELECT cohort_day, CAST(date_diff('day', cohort_day, day) AS INTEGER) AS day_offset, count(*) AS events,
         count(DISTINCT user_id) AS users FROM ev JOIN firsts USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_day, g.day_offset, g.events, g.users, g.events / b.events AS ratio
FROM grid g LEFT JOIN (SELECT cohort_day, events FROM grid WHERE day_offset = 0) b USING (cohort_day)
