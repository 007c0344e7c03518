-- needs: accepted_elements
WITH raw AS (
    SELECT json_extract_string(e, '$.fixture.date') AS d, e, ingestion_date
    FROM accepted_elements WHERE endpoint = 'fixtures'
),
flat AS (
    SELECT
        TRY_CAST(json_extract_string(e, '$.fixture.id') AS BIGINT) AS fixture_id,
        TRY_CAST(d AS TIMESTAMP)
            - CASE WHEN regexp_extract(d, '([+-])(\d{2}):?(\d{2})$', 1) = '' THEN INTERVAL 0 MINUTE
                   ELSE to_minutes(
                        (CASE WHEN regexp_extract(d, '([+-])(\d{2}):?(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(regexp_extract(d, '([+-])(\d{2}):?(\d{2})$', 2) AS BIGINT) * 60
                           + CAST(regexp_extract(d, '([+-])(\d{2}):?(\d{2})$', 3) AS BIGINT)))
              END AS match_date,
        TRY_CAST(json_extract_string(e, '$.league.id') AS BIGINT) AS league_id,
        TRY_CAST(json_extract_string(e, '$.league.season') AS BIGINT) AS season,
        json_extract_string(e, '$.league.name') AS league_name,
        json_extract_string(e, '$.league.country') AS league_country,
        TRY_CAST(json_extract_string(e, '$.teams.home.id') AS BIGINT) AS home_team_id,
        json_extract_string(e, '$.teams.home.name') AS home_team_name,
        TRY_CAST(json_extract_string(e, '$.teams.away.id') AS BIGINT) AS away_team_id,
        json_extract_string(e, '$.teams.away.name') AS away_team_name,
        TRY_CAST(json_extract_string(e, '$.goals.home') AS BIGINT) AS home_score,
        TRY_CAST(json_extract_string(e, '$.goals.away') AS BIGINT) AS away_score,
        TRY_CAST(json_extract_string(e, '$.fixture.venue.id') AS BIGINT) AS venue_id,
        json_extract_string(e, '$.fixture.venue.name') AS venue_name,
        json_extract_string(e, '$.fixture.venue.city') AS venue_city,
        json_extract_string(e, '$.fixture.status.short') AS match_status,
        ingestion_date
    FROM raw
)
SELECT
    md5(concat_ws('-',
        coalesce(CAST(fixture_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(season AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fixture_key,
    *
FROM flat
QUALIFY row_number() OVER (
    PARTITION BY fixture_id
    ORDER BY ingestion_date DESC NULLS LAST,
        match_date ASC NULLS LAST, league_id ASC NULLS LAST, season ASC NULLS LAST,
        league_name ASC NULLS LAST, league_country ASC NULLS LAST, home_team_id ASC NULLS LAST,
        home_team_name ASC NULLS LAST, away_team_id ASC NULLS LAST, away_team_name ASC NULLS LAST,
        home_score ASC NULLS LAST, away_score ASC NULLS LAST, venue_id ASC NULLS LAST,
        venue_name ASC NULLS LAST, venue_city ASC NULLS LAST, match_status ASC NULLS LAST
) = 1
