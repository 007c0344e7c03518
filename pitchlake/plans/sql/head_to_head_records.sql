-- needs: stg_fixtures
WITH p AS (
    SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
           CASE WHEN home_team_id < away_team_id THEN home_score ELSE away_score END AS a,
           CASE WHEN home_team_id < away_team_id THEN away_score ELSE home_score END AS b
    FROM stg_fixtures
    WHERE match_status IN ('FT', 'AET', 'PEN') AND home_score IS NOT NULL AND away_score IS NOT NULL
      AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT team_a, team_b, count(*) AS meetings,
       count(*) FILTER (WHERE a > b) AS team_a_wins,
       count(*) FILTER (WHERE b > a) AS team_b_wins,
       count(*) FILTER (WHERE a = b) AS draws,
       CAST(sum(a) AS BIGINT) AS team_a_goals, CAST(sum(b) AS BIGINT) AS team_b_goals
FROM p GROUP BY team_a, team_b
