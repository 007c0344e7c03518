-- needs: stg_standings, computed_league_table
SELECT s.league_id, s.season, s.team_id,
       s.played AS feed_played, coalesce(c.played, 0) AS computed_played,
       s.points AS feed_points, coalesce(c.points, 0) AS computed_points,
       s.goal_diff AS feed_goal_diff, coalesce(c.goal_diff, 0) AS computed_goal_diff,
       coalesce(s.played = coalesce(c.played, 0) AND s.points = coalesce(c.points, 0)
                AND s.goal_diff = coalesce(c.goal_diff, 0), false) AS agrees
FROM stg_standings s
LEFT JOIN computed_league_table c
  ON s.league_id = c.league_id AND s.season = c.season AND s.team_id = c.team_id
WHERE s.league_id IS NOT NULL AND s.season IS NOT NULL AND s.team_id IS NOT NULL
