-- needs: accepted_elements
WITH leagues AS (
    SELECT e, ingestion_date,
           CASE WHEN json_type(e, '$.league.standings') = 'ARRAY'
                THEN CAST(json_extract(e, '$.league.standings') AS JSON[]) END AS groups
    FROM accepted_elements WHERE endpoint = 'standings'
),
groups AS (SELECT e, ingestion_date, unnest(groups) AS g FROM leagues WHERE len(groups) > 0),
lists AS (SELECT e, ingestion_date, CASE WHEN json_type(g) = 'ARRAY' THEN CAST(g AS JSON[]) END AS entries FROM groups),
entries AS (SELECT e, ingestion_date, unnest(entries) AS s FROM lists WHERE len(entries) > 0),
flat AS (
    SELECT
        TRY_CAST(json_extract_string(e, '$.league.id') AS BIGINT) AS league_id,
        json_extract_string(e, '$.league.name') AS league_name,
        json_extract_string(e, '$.league.country') AS league_country,
        TRY_CAST(json_extract_string(e, '$.league.season') AS BIGINT) AS season,
        TRY_CAST(json_extract_string(s, '$.rank') AS BIGINT) AS rank,
        TRY_CAST(json_extract_string(s, '$.team.id') AS BIGINT) AS team_id,
        json_extract_string(s, '$.team.name') AS team_name,
        TRY_CAST(json_extract_string(s, '$.points') AS BIGINT) AS points,
        TRY_CAST(json_extract_string(s, '$.goalsDiff') AS BIGINT) AS goal_diff,
        json_extract_string(s, '$.form') AS form,
        TRY_CAST(json_extract_string(s, '$.all.played') AS BIGINT) AS played,
        TRY_CAST(json_extract_string(s, '$.all.win') AS BIGINT) AS wins,
        TRY_CAST(json_extract_string(s, '$.all.draw') AS BIGINT) AS draws,
        TRY_CAST(json_extract_string(s, '$.all.lose') AS BIGINT) AS losses,
        ingestion_date
    FROM entries
)
SELECT
    md5(concat_ws('-',
        coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(season AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS standing_key,
    *
FROM flat
QUALIFY row_number() OVER (
    PARTITION BY league_id, team_id
    ORDER BY ingestion_date DESC NULLS LAST,
        league_name ASC NULLS LAST, league_country ASC NULLS LAST, season ASC NULLS LAST,
        rank ASC NULLS LAST, team_name ASC NULLS LAST, points ASC NULLS LAST,
        goal_diff ASC NULLS LAST, form ASC NULLS LAST, played ASC NULLS LAST, wins ASC NULLS LAST,
        draws ASC NULLS LAST, losses ASC NULLS LAST
) = 1
