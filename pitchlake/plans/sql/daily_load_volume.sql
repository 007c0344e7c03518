-- needs:
WITH f AS (
    SELECT 'fixtures' AS entity, ingestion_date, file_path, league_id, fixture.id AS record_id FROM fixture_feed
    UNION ALL SELECT 'players', ingestion_date, file_path, league_id, player.id FROM player_feed
    UNION ALL SELECT 'standings', ingestion_date, file_path, league_id, league.id FROM standing_feed
)
SELECT entity, ingestion_date, count(DISTINCT file_path) AS files, count(*) AS rows,
       count(DISTINCT record_id) AS distinct_ids, count(DISTINCT league_id) AS leagues
FROM f GROUP BY entity, ingestion_date
