-- needs:
WITH f AS (
    SELECT 'fixtures' AS entity, file_path, ingestion_date, landed_at FROM fixture_feed
    UNION ALL SELECT 'players', file_path, ingestion_date, landed_at FROM player_feed
    UNION ALL SELECT 'standings', file_path, ingestion_date, landed_at FROM standing_feed
),
g AS (
    SELECT entity, file_path, min(ingestion_date) AS ingestion_date, min(landed_at) AS first_landed_at,
           count(*) AS rows
    FROM f GROUP BY entity, file_path
)
SELECT entity, file_path, ingestion_date, first_landed_at,
       CAST(date_diff('day', ingestion_date, CAST(timezone('UTC', first_landed_at) AS DATE)) AS INTEGER) AS days_late,
       rows
FROM g
WHERE date_diff('day', ingestion_date, CAST(timezone('UTC', first_landed_at) AS DATE)) > 3
