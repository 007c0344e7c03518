-- needs:
WITH groups AS (
    SELECT league, ingestion_date, landed_at, unnest(league.standings) AS g
    FROM standing_feed
    WHERE len(league.standings) > 0
),
entries AS (
    SELECT league, ingestion_date, landed_at, unnest(g) AS e
    FROM groups
    WHERE len(g) > 0
),
flat AS (
    SELECT
        league.id AS league_id,
        league.name AS league_name,
        league.country AS league_country,
        league.season AS season,
        e.rank AS rank,
        e.team.id AS team_id,
        e.team.name AS team_name,
        e.points AS points,
        e.goalsDiff AS goal_diff,
        e.form AS form,
        e."all".played AS played,
        e."all".win AS wins,
        e."all".draw AS draws,
        e."all".lose AS losses,
        ingestion_date,
        landed_at
    FROM entries
)
SELECT
    md5(concat_ws('-',
        coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(season AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS standing_key,
    *
FROM flat
