-- needs:
SELECT fixture.id AS fixture_id, ingestion_date, file_path, landed_at
FROM fixture_feed
WHERE ingestion_date >= DATE '2024-02-27'
