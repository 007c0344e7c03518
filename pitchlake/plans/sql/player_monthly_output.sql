WITH entries AS (
    SELECT DISTINCT player.id AS player_id, ingestion_date, unnest(statistics) AS s FROM player_feed
),
known AS (
    SELECT player_id, s.team.id AS team_id, s.league.season AS season, s.league.id AS league_id, ingestion_date, s
    FROM entries
    WHERE player_id IS NOT NULL AND s.team.id IS NOT NULL AND s.league.id IS NOT NULL AND s.league.season IS NOT NULL
),
months AS (
    SELECT DISTINCT player_id, team_id, season, CAST(date_trunc('month', ingestion_date) AS DATE) AS month FROM known
),
-- Everything known by the end of each month, and by the end of the month before.
seen AS (
    SELECT m.month, k.*, e.sign
    FROM months m
    CROSS JOIN (VALUES (1, 1), (0, -1)) AS e (months_on, sign)
    JOIN known k ON k.player_id = m.player_id AND k.team_id = m.team_id AND k.season = m.season
         AND k.ingestion_date < m.month + to_months(e.months_on)
    QUALIFY k.ingestion_date = max(k.ingestion_date) OVER (
        PARTITION BY m.month, e.sign, k.player_id, k.team_id, k.season, k.league_id)
)
SELECT player_id, team_id, season, month,
       CAST(sum(sign * coalesce(s.games.minutes, 0)) AS BIGINT) AS minutes_played,
       CAST(sum(sign * coalesce(s.goals.total, 0)) AS BIGINT) AS goals,
       CAST(sum(sign * coalesce(s.goals.assists, 0)) AS BIGINT) AS assists
FROM seen
GROUP BY player_id, team_id, season, month
