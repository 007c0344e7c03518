-- needs: team_match_results
WITH t AS (
    SELECT league_id, season, team_id, count(*) AS played,
           count(*) FILTER (WHERE result = 'W') AS wins,
           count(*) FILTER (WHERE result = 'D') AS draws,
           count(*) FILTER (WHERE result = 'L') AS losses,
           CAST(sum(goals_for) AS BIGINT) AS goals_for,
           CAST(sum(goals_against) AS BIGINT) AS goals_against
    FROM team_match_results
    WHERE result IS NOT NULL AND league_id IS NOT NULL AND season IS NOT NULL
    GROUP BY league_id, season, team_id
)
SELECT *, goals_for - goals_against AS goal_diff, 3 * wins + draws AS points,
       CAST(row_number() OVER (PARTITION BY league_id, season
            ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC,
                     team_id ASC NULLS LAST) AS INTEGER) AS position
FROM t
