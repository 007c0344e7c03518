-- needs: player_moves, stg_players
SELECT CAST(year(m.moved_on) AS INTEGER) AS year, a.league_country AS from_country, b.league_country AS to_country,
       count(*) AS moves, count(DISTINCT m.player_id) AS players,
       avg(b.age) AS mean_age, avg(a.rating) AS mean_rating
FROM player_moves m
LEFT JOIN stg_players a ON a.player_id = m.player_id AND a.team_id = m.from_team_id
LEFT JOIN stg_players b ON b.player_id = m.player_id AND b.team_id = m.to_team_id
GROUP BY ALL
