-- needs: accepted_elements
WITH p AS (
    SELECT e, ingestion_date,
           CASE WHEN json_type(e, '$.statistics') = 'ARRAY'
                THEN CAST(json_extract(e, '$.statistics') AS JSON[]) END AS stats
    FROM accepted_elements WHERE endpoint = 'players'
),
x AS (SELECT e, ingestion_date, unnest(stats) AS s FROM p WHERE len(stats) > 0),
flat AS (
    SELECT
        TRY_CAST(json_extract_string(e, '$.player.id') AS BIGINT) AS player_id,
        json_extract_string(e, '$.player.name') AS App_name,
        json_extract_string(e, '$.player.firstname') AS first_name,
        json_extract_string(e, '$.player.lastname') AS last_name,
        json_extract_string(e, '$.player.nationality') AS nationality,
        TRY_CAST(json_extract_string(e, '$.player.age') AS BIGINT) AS age,
        TRY_CAST(json_extract_string(s, '$.team.id') AS BIGINT) AS team_id,
        json_extract_string(s, '$.team.name') AS team_name,
        json_extract_string(s, '$.league.name') AS league_name,
        json_extract_string(s, '$.league.country') AS league_country,
        TRY_CAST(json_extract_string(s, '$.league.season') AS BIGINT) AS league_season,
        json_extract_string(s, '$.games.position') AS position,
        TRY_CAST(json_extract_string(s, '$.goals.total') AS BIGINT) AS goals,
        CASE WHEN regexp_matches(trim(json_extract_string(s, '$.games.rating')),
                                 '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(trim(json_extract_string(s, '$.games.rating')) AS DOUBLE) END AS rating,
        TRY_CAST(json_extract_string(s, '$.games.minutes') AS BIGINT) AS minutes_played,
        TRY_CAST(json_extract_string(s, '$.cards.yellow') AS BIGINT) AS yellow_cards,
        TRY_CAST(json_extract_string(s, '$.goals.assists') AS BIGINT) AS assists,
        ingestion_date
    FROM x
)
SELECT
    md5(concat_ws('-',
        coalesce(CAST(player_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(league_name AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS player_stat_key,
    *
FROM flat
QUALIFY row_number() OVER (
    PARTITION BY player_id, team_id
    ORDER BY ingestion_date DESC NULLS LAST,
        App_name ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
        nationality ASC NULLS LAST, age ASC NULLS LAST, team_name ASC NULLS LAST,
        league_name ASC NULLS LAST, league_country ASC NULLS LAST, league_season ASC NULLS LAST,
        position ASC NULLS LAST, goals ASC NULLS LAST, rating ASC NULLS LAST,
        minutes_played ASC NULLS LAST, yellow_cards ASC NULLS LAST, assists ASC NULLS LAST
) = 1
