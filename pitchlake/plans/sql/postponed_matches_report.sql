-- needs: stg_fixtures
WITH p AS (
    SELECT fixture.id AS fixture_id, min(ingestion_date) AS first_postponed_on, count(*) AS postponed_loads
    FROM fixture_feed
    WHERE fixture.id IS NOT NULL AND fixture.status.short = 'PST'
    GROUP BY fixture.id
)
SELECT p.fixture_id, p.first_postponed_on, p.postponed_loads, s.match_status AS latest_status,
       s.match_date AS latest_match_date, s.ingestion_date AS latest_load,
       coalesce(s.match_status IN ('FT', 'AET', 'PEN'), false) AS played_later
FROM p LEFT JOIN stg_fixtures s ON p.fixture_id = s.fixture_id
