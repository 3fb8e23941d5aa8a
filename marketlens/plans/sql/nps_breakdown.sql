SELECT strftime(answered_at, '%Y-%m') AS month, count(*) AS responses, count(*) FILTER (WHERE score <= 6) AS detractors,
       count(*) FILTER (WHERE score IN (7, 8)) AS neutrals, count(*) FILTER (WHERE score >= 9) AS promoters,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM survey_responses WHERE score IS NOT NULL GROUP BY 1
