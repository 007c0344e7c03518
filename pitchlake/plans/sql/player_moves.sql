-- needs: player_team_spells
WITH o AS (
    SELECT player_id, team_id, first_seen,
           lag(team_id) OVER (PARTITION BY player_id ORDER BY first_seen, team_id) AS from_team_id,
           row_number() OVER (PARTITION BY player_id ORDER BY first_seen, team_id) AS n
    FROM player_team_spells
)
SELECT player_id, CAST(n - 1 AS INTEGER) AS move_number, from_team_id, team_id AS to_team_id,
       first_seen AS moved_on
FROM o WHERE n > 1
