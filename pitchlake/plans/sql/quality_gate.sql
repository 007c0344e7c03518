-- needs: fct_matches, dim_teams
WITH counts AS (
    SELECT 'fct_matches' AS table_name, 'unique_fixture_id' AS check_name,
           coalesce(sum(n), 0) AS failures
    FROM (SELECT count(*) AS n FROM fct_matches WHERE fixture_id IS NOT NULL
          GROUP BY fixture_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_matches', 'not_null_fixture_id', count(*) FILTER (WHERE fixture_id IS NULL) FROM fct_matches
    UNION ALL
    SELECT 'fct_matches', 'not_null_total_goals', count(*) FILTER (WHERE total_goals IS NULL) FROM fct_matches
    UNION ALL
    SELECT 'fct_matches', 'accepted_values_match_status',
           count(*) FILTER (WHERE match_status IS NOT NULL AND match_status NOT IN
               ('AET', 'FT', 'PEN', 'CANC', 'ABD', '1H', '2H', 'HT', 'LIVE', 'NS', 'TBD'))
    FROM fct_matches
    UNION ALL
    SELECT 'fct_matches', 'scores_non_negative',
           count(*) FILTER (WHERE home_score < 0 OR away_score < 0) FROM fct_matches
    UNION ALL
    SELECT 'dim_teams', 'unique_team_id', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM dim_teams WHERE team_id IS NOT NULL
          GROUP BY team_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_teams', 'not_null_team_id', count(*) FILTER (WHERE team_id IS NULL) FROM dim_teams
)
SELECT table_name, check_name, CAST(failures AS BIGINT) AS failures, 'error' AS severity,
       failures = 0 AS passed,
       bool_and(failures = 0) OVER () AS publish
FROM counts
