-- needs: fct_matches, dim_teams
SELECT 'fct_matches' AS table_name, 'fixture_id' AS column_name, fixture_id AS value,
       count(*) AS occurrences
FROM fct_matches WHERE fixture_id IS NOT NULL GROUP BY fixture_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_teams', 'team_id', team_id, count(*)
FROM dim_teams WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1
