-- needs:
WITH f AS (
    SELECT file_path, season, league_id, ingestion_date, league.season AS payload_season FROM fixture_feed
    UNION ALL SELECT file_path, season, league_id, ingestion_date, NULL FROM player_feed
    UNION ALL SELECT file_path, season, league_id, ingestion_date, league.season FROM standing_feed
),
p AS (
    SELECT *,
        TRY_CAST(nullif(regexp_extract(file_path, '(?:^|/)season=([^/]*)', 1), '') AS BIGINT) AS path_season,
        TRY_CAST(nullif(regexp_extract(file_path, '(?:^|/)league_id=([^/]*)', 1), '') AS BIGINT) AS path_league_id,
        TRY_CAST(nullif(regexp_extract(file_path, '(?:^|/)ingestion_date=([^/]*)', 1), '') AS DATE) AS path_date
    FROM f
)
SELECT file_path,
       nullif(regexp_extract(file_path, '(?:^|/)raw/([^/]+)/', 1), '') AS entity,
       path_season, path_league_id, path_date,
       count(*) AS rows,
       count(*) FILTER (WHERE season IS DISTINCT FROM path_season
                          OR league_id IS DISTINCT FROM path_league_id
                          OR ingestion_date IS DISTINCT FROM path_date
                          OR coalesce(payload_season <> path_season, false)) AS mismatched_rows
FROM p
GROUP BY file_path, path_season, path_league_id, path_date
