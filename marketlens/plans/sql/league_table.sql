WITH m AS (
  SELECT DISTINCT ON (match_id) * FROM matches WHERE is_played AND home_goals IS NOT NULL AND away_goals IS NOT NULL
),
sides AS (
  SELECT league, home_team AS team, home_goals AS f, away_goals AS a, home_xg - away_xg AS x FROM m
  UNION ALL SELECT league, away_team, away_goals, home_goals, away_xg - home_xg FROM m
),
teams AS (
  SELECT league, team, count(*) AS games, count(*) FILTER (WHERE f > a) AS wins, count(*) FILTER (WHERE f = a) AS draws,
         count(*) FILTER (WHERE f < a) AS losses,
         CAST(sum(CASE WHEN f > a THEN 3 WHEN f = a THEN 1 ELSE 0 END) AS BIGINT) AS points,
         CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(a) AS BIGINT) AS goals_against, CAST(sum(f - a) AS BIGINT) AS goal_diff,
         round(sum(x), 3) AS xg_diff
  FROM sides GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY league ORDER BY points DESC, goal_diff DESC, goals_for DESC) AS INTEGER) AS position
FROM teams
