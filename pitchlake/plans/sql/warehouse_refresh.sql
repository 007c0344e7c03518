-- needs: dim_leagues, dim_teams, dim_players, dim_venues, fct_matches, fct_season_standing, fct_player_season_stats, bridge_team_league, fct_transfers
SELECT 'dim_leagues' AS table_name, count(*) AS row_count FROM dim_leagues
UNION ALL SELECT 'dim_teams', count(*) FROM dim_teams
UNION ALL SELECT 'dim_players', count(*) FROM dim_players
UNION ALL SELECT 'dim_venues', count(*) FROM dim_venues
UNION ALL SELECT 'fct_matches', count(*) FROM fct_matches
UNION ALL SELECT 'fct_season_standing', count(*) FROM fct_season_standing
UNION ALL SELECT 'fct_player_season_stats', count(*) FROM fct_player_season_stats
UNION ALL SELECT 'bridge_team_league', count(*) FROM bridge_team_league
UNION ALL SELECT 'fct_transfers', count(*) FROM fct_transfers
UNION ALL SELECT 'players_snapshot', count(*) FROM dim_players
