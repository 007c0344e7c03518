WITH entries AS (SELECT player.id AS player_id, ingestion_date, unnest(statistics) AS s FROM player_feed),
latest AS (
    SELECT * FROM entries
    WHERE player_id IS NOT NULL AND s.team.id IS NOT NULL AND s.league.id IS NOT NULL AND s.league.season IS NOT NULL
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY player_id, s.team.id, s.league.season, s.league.id)
),
counted AS (SELECT DISTINCT player_id, s, ingestion_date FROM latest)
SELECT
    player_id, s.team.id AS team_id, s.league.season AS season,
    count(DISTINCT s.league.id) AS competitions,
    CAST(sum(s.games.appearences) AS BIGINT) AS appearances,
    CAST(sum(s.games.minutes) AS BIGINT) AS minutes_played,
    CAST(sum(s.goals.total) AS BIGINT) AS goals,
    CAST(sum(s.goals.assists) AS BIGINT) AS assists,
    CAST(sum(s.cards.yellow) AS BIGINT) AS yellow_cards,
    CAST(sum(s.cards.red) AS BIGINT) AS red_cards,
    max(ingestion_date) AS last_loaded_at
FROM counted
GROUP BY ALL
