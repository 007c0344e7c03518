-- needs: stg_players, dim_teams
SELECT team_id, min(team_name) AS team_name, count(DISTINCT player_id) AS players, count(*) AS entries
FROM stg_players
WHERE team_id IS NOT NULL
  AND team_id NOT IN (SELECT team_id FROM dim_teams WHERE team_id IS NOT NULL)
GROUP BY team_id
