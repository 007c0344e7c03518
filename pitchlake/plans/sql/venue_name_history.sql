-- needs:
SELECT fixture.venue.id AS venue_id,
       lower(regexp_replace(nfc_normalize(fixture.venue.name), '^\s+|\s+$', '', 'g')) AS normalized_name,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
       count(*) AS sightings, count(DISTINCT fixture.venue.city) AS cities
FROM fixture_feed
WHERE fixture.venue.id IS NOT NULL AND fixture.venue.name IS NOT NULL
GROUP BY ALL
