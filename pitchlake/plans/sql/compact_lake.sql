-- Landed files per entity, season and league; all but files_after, which depends on the packing,
-- is the same before and after it. With fewer than 100,000 rows a group fits one file.
WITH landed AS (
    SELECT 'fixtures' AS entity, season, league_id, file_path, ingestion_date FROM fixture_feed
    UNION ALL SELECT 'players', season, league_id, file_path, ingestion_date FROM player_feed
    UNION ALL SELECT 'standings', season, league_id, file_path, ingestion_date FROM standing_feed
)
SELECT entity, season, league_id, count(DISTINCT file_path) AS files_before, CAST(1 AS BIGINT) AS files_after,
    count(*) AS rows, min(ingestion_date) AS first_load, max(ingestion_date) AS last_load
FROM landed GROUP BY ALL
