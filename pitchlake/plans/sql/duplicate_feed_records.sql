-- needs:
WITH f AS (
    SELECT 'fixtures' AS entity, file_path, count(*) AS rows,
           count(DISTINCT (fixture, league, teams, goals, score, season, league_id, ingestion_date, landed_at)) AS distinct_rows
    FROM fixture_feed GROUP BY file_path
    UNION ALL
    SELECT 'players', file_path, count(*),
           count(DISTINCT (player, statistics, season, league_id, ingestion_date, landed_at))
    FROM player_feed GROUP BY file_path
    UNION ALL
    SELECT 'standings', file_path, count(*),
           count(DISTINCT (league, season, league_id, ingestion_date, landed_at))
    FROM standing_feed GROUP BY file_path
)
SELECT entity, file_path, rows, distinct_rows, rows - distinct_rows AS repeats
FROM f WHERE rows > distinct_rows
