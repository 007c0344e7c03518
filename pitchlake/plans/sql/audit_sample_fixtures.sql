-- needs: stg_fixtures
SELECT fixture_key, fixture_id, league_id, season, match_status, ingestion_date
FROM stg_fixtures
WHERE CAST(('0x' || substr(fixture_key, 1, 4)) AS INTEGER) < 656
