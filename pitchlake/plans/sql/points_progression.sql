-- needs: team_match_results
WITH r AS (
    SELECT *, CAST(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS INTEGER) AS points
    FROM team_match_results
    WHERE result IS NOT NULL AND league_id IS NOT NULL AND season IS NOT NULL AND match_date IS NOT NULL
)
SELECT league_id, season, team_id,
       CAST(row_number() OVER w AS INTEGER) AS matchday, fixture_id, points,
       CAST(sum(points) OVER w AS BIGINT) AS cumulative_points,
       CAST(sum(goals_for - goals_against) OVER w AS BIGINT) AS cumulative_goal_diff
FROM r
WINDOW w AS (PARTITION BY league_id, season, team_id ORDER BY match_date, fixture_id, side DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
