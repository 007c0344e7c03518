-- needs:
WITH f AS (
    SELECT 'fixtures' AS entity, league_id, ingestion_date, landed_at, file_path FROM fixture_feed
    UNION ALL SELECT 'players', league_id, ingestion_date, landed_at, file_path FROM player_feed
    UNION ALL SELECT 'standings', league_id, ingestion_date, landed_at, file_path FROM standing_feed
),
g AS (
    SELECT entity, league_id, max(ingestion_date) AS last_load, max(landed_at) AS last_landed_at,
           count(DISTINCT file_path) AS files, count(*) AS rows
    FROM f GROUP BY entity, league_id
)
SELECT *, CAST(date_diff('day', last_load, max(last_load) OVER (PARTITION BY entity)) AS INTEGER) AS lag_days
FROM g
