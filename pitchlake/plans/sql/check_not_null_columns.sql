-- needs: fct_matches, dim_teams
SELECT 'fct_matches' AS table_name, 'fixture_id' AS column_name, fixture_key AS row_key
FROM fct_matches WHERE fixture_id IS NULL
UNION ALL
SELECT 'fct_matches', 'total_goals', fixture_key FROM fct_matches WHERE total_goals IS NULL
UNION ALL
SELECT 'dim_teams', 'team_id', team_key FROM dim_teams WHERE team_id IS NULL
