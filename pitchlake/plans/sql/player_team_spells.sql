-- needs:
WITH e AS (
    SELECT player.id AS player_id, ingestion_date, unnest(statistics) AS s
    FROM player_feed WHERE len(statistics) > 0
)
SELECT player_id, s.team.id AS team_id, min(ingestion_date) AS first_seen,
       max(ingestion_date) AS last_seen, count(*) AS loads,
       count(DISTINCT s.league.season) AS seasons, count(DISTINCT s.league.name) AS competitions
FROM e
WHERE player_id IS NOT NULL AND s.team.id IS NOT NULL
GROUP BY player_id, s.team.id
