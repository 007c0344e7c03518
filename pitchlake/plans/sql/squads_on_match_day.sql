-- needs: player_rows, fixture_rows, stg_fixtures, team_match_results
WITH loads AS (
    SELECT player_id, league_season AS season, ingestion_date, team_id, max(rating) AS rating
    FROM player_rows WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND league_season IS NOT NULL
    GROUP BY ALL
),
matches AS (
    SELECT fixture_id, side, team_id, season, match_date, CAST(match_date AS DATE) AS day FROM team_match_results
    WHERE result IS NOT NULL AND season IS NOT NULL AND match_date IS NOT NULL
),
days AS (SELECT DISTINCT season, day FROM matches),
latest AS (
    SELECT d.season, d.day, l.player_id, max(l.ingestion_date) AS ingestion_date
    FROM days d JOIN loads l ON l.season = d.season AND l.ingestion_date < d.day GROUP BY ALL
),
squads AS (
    SELECT season, day, team_id, count(*) AS squad_size, count(rating) AS rated_players,
        CAST(sum(CAST(rating AS DECIMAL(20, 10))) AS DOUBLE) / nullif(count(rating), 0) AS mean_rating
    FROM latest JOIN loads USING (season, player_id, ingestion_date) GROUP BY ALL
)
SELECT fixture_id, side, team_id, match_date, coalesce(squad_size, 0) AS squad_size,
    coalesce(rated_players, 0) AS rated_players, mean_rating
FROM matches LEFT JOIN squads USING (season, day, team_id)
