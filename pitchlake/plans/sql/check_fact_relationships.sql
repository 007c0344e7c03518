-- needs: fct_matches, fct_season_standing, fct_player_season_stats, dim_leagues, dim_teams, dim_players
WITH refs AS (
    SELECT 'fct_matches' AS fact_table, 'league_key' AS column_name, league_key AS key_value,
           league_key IN (SELECT league_key FROM dim_leagues WHERE league_key IS NOT NULL) AS found
    FROM fct_matches
    UNION ALL
    SELECT 'fct_matches', 'home_team_key', home_team_key,
           home_team_key IN (SELECT team_key FROM dim_teams WHERE team_key IS NOT NULL) FROM fct_matches
    UNION ALL
    SELECT 'fct_matches', 'away_team_key', away_team_key,
           away_team_key IN (SELECT team_key FROM dim_teams WHERE team_key IS NOT NULL) FROM fct_matches
    UNION ALL
    SELECT 'fct_season_standing', 'league_key', league_key,
           league_key IN (SELECT league_key FROM dim_leagues WHERE league_key IS NOT NULL) FROM fct_season_standing
    UNION ALL
    SELECT 'fct_season_standing', 'team_key', team_key,
           team_key IN (SELECT team_key FROM dim_teams WHERE team_key IS NOT NULL) FROM fct_season_standing
    UNION ALL
    SELECT 'fct_player_season_stats', 'player_key', player_key,
           player_key IN (SELECT player_key FROM dim_players WHERE player_key IS NOT NULL) FROM fct_player_season_stats
    UNION ALL
    SELECT 'fct_player_season_stats', 'team_key', team_key,
           team_key IN (SELECT team_key FROM dim_teams WHERE team_key IS NOT NULL) FROM fct_player_season_stats
)
SELECT fact_table, column_name, key_value, count(*) AS orphan_rows
FROM refs
WHERE key_value IS NOT NULL AND NOT found
GROUP BY fact_table, column_name, key_value
