-- needs: stg_fixtures, stg_standings
WITH candidates AS (
    SELECT home_team_id AS team_id, home_team_name AS team_name, ingestion_date FROM stg_fixtures
    UNION ALL
    SELECT away_team_id, away_team_name, ingestion_date FROM stg_fixtures
    UNION ALL
    SELECT team_id, team_name, ingestion_date FROM stg_standings
)
SELECT
    md5(coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS team_key,
    team_id, team_name, ingestion_date AS last_loaded_at
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY team_id ORDER BY ingestion_date DESC NULLS LAST, team_name ASC NULLS LAST
) = 1
