-- needs:
WITH entries AS (
    SELECT player, ingestion_date, landed_at, unnest(statistics) AS s
    FROM player_feed
    WHERE len(statistics) > 0
),
flat AS (
    SELECT
        player.id AS player_id,
        player.name AS App_name,
        player.firstname AS first_name,
        player.lastname AS last_name,
        player.nationality AS nationality,
        player.age AS age,
        s.team.id AS team_id,
        s.team.name AS team_name,
        s.league.name AS league_name,
        s.league.country AS league_country,
        s.league.season AS league_season,
        s.games.position AS position,
        s.goals.total AS goals,
        CASE WHEN regexp_matches(trim(s.games.rating), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(trim(s.games.rating) AS DOUBLE) END AS rating,
        s.games.minutes AS minutes_played,
        s.cards.yellow AS yellow_cards,
        s.goals.assists AS assists,
        ingestion_date,
        landed_at
    FROM entries
)
SELECT
    md5(concat_ws('-',
        coalesce(CAST(player_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(league_name AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS player_stat_key,
    *
FROM flat
