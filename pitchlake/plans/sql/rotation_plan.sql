-- needs:
WITH days AS (
    SELECT CAST(unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY)) AS DATE) AS plan_date
    FROM fixture_feed
),
n AS (SELECT count(*) AS n FROM tracked_leagues)
SELECT d.plan_date, e.entity, t.league_id
FROM days d
CROSS JOIN n
JOIN tracked_leagues t ON t.slot = dayofyear(d.plan_date) % n.n
CROSS JOIN (VALUES ('fixtures'), ('players'), ('standings')) e(entity)
