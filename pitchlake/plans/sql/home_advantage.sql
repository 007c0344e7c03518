-- needs: fct_matches, dim_teams
WITH sides AS (
    SELECT home_team_key AS team_key, fixture_key, fixture_id, home_score > away_score AS home_win, false AS away_win FROM fct_matches
    UNION ALL
    SELECT away_team_key, fixture_key, fixture_id, false, away_score > home_score FROM fct_matches
),
matches AS (  -- a team that plays itself has one match, not two
    SELECT team_key, fixture_key, any_value(fixture_id) AS fixture_id,
           coalesce(bool_or(home_win), false) AS home_win, coalesce(bool_or(away_win), false) AS away_win
    FROM sides GROUP BY team_key, fixture_key
),
teams AS (
    SELECT team_name, count(*) FILTER (WHERE home_win) AS home_wins, count(*) FILTER (WHERE away_win) AS away_wins
    FROM matches JOIN dim_teams USING (team_key)
    GROUP BY team_name HAVING count(fixture_id) > 10
)
SELECT team_name, home_wins, away_wins, home_wins - away_wins AS home_advantage_score
FROM teams
ORDER BY home_advantage_score DESC, team_name ASC NULLS LAST
