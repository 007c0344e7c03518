-- needs: fct_matches, dim_teams
SELECT t.team_name, CAST(sum(m.total_goals) AS BIGINT) AS goals
FROM fct_matches m
JOIN dim_teams t ON m.home_team_key = t.team_key
GROUP BY t.team_name
ORDER BY goals DESC NULLS LAST, t.team_name ASC NULLS LAST
LIMIT 10
