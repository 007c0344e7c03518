-- needs: dim_leagues, dim_teams, dim_players, dim_venues, fct_matches, fct_season_standing, fct_player_season_stats
WITH m AS (
    SELECT 'dim_leagues' AS table_name, max(last_loaded_at) AS m FROM dim_leagues
    UNION ALL SELECT 'dim_teams', max(last_loaded_at) FROM dim_teams
    UNION ALL SELECT 'dim_players', max(last_loaded_at) FROM dim_players
    UNION ALL SELECT 'dim_venues', max(last_loaded_at) FROM dim_venues
    UNION ALL SELECT 'fct_matches', max(last_loaded_at) FROM fct_matches
    UNION ALL SELECT 'fct_season_standing', max(last_loaded_at) FROM fct_season_standing
    UNION ALL SELECT 'fct_player_season_stats', max(last_loaded_at) FROM fct_player_season_stats
)
SELECT table_name, coalesce(m, DATE '1900-01-01') AS high_water_mark,
       CAST(coalesce(m, DATE '1900-01-01') - INTERVAL 3 DAY AS DATE) AS cutoff
FROM m
