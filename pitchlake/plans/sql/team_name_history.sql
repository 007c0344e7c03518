-- needs:
WITH g AS (
    SELECT league, ingestion_date, unnest(league.standings) AS grp
    FROM standing_feed WHERE len(league.standings) > 0
),
e AS (SELECT ingestion_date, unnest(grp) AS en FROM g WHERE len(grp) > 0),
s AS (
    SELECT teams.home.id AS team_id, teams.home.name AS name, ingestion_date FROM fixture_feed
    UNION ALL SELECT teams.away.id, teams.away.name, ingestion_date FROM fixture_feed
    UNION ALL SELECT en.team.id, en.team.name, ingestion_date FROM e
)
SELECT team_id, lower(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g')) AS normalized_name,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
       count(*) AS sightings, count(DISTINCT name) AS spellings
FROM s WHERE team_id IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
