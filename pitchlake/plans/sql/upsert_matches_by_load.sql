-- needs: fixture_rows, dim_leagues, dim_teams
WITH batches AS (
    SELECT * FROM fixture_rows
    QUALIFY row_number() OVER (
        PARTITION BY fixture_id, ingestion_date
        ORDER BY match_date ASC NULLS LAST, league_id ASC NULLS LAST, season ASC NULLS LAST,
            league_name ASC NULLS LAST, league_country ASC NULLS LAST, home_team_id ASC NULLS LAST,
            home_team_name ASC NULLS LAST, away_team_id ASC NULLS LAST, away_team_name ASC NULLS LAST,
            home_score ASC NULLS LAST, away_score ASC NULLS LAST, venue_id ASC NULLS LAST,
            venue_name ASC NULLS LAST, venue_city ASC NULLS LAST, match_status ASC NULLS LAST
    ) = 1
),
latest AS (
    SELECT * FROM batches
    QUALIFY row_number() OVER (PARTITION BY fixture_key ORDER BY ingestion_date DESC) = 1
)
SELECT
    f.fixture_key, f.fixture_id, l.league_key,
    coalesce(h.team_key, '-1') AS home_team_key,
    coalesce(a.team_key, '-1') AS away_team_key,
    f.home_score, f.away_score, f.home_score + f.away_score AS total_goals,
    f.match_status, f.match_date, f.ingestion_date AS last_loaded_at
FROM latest f
LEFT JOIN dim_leagues l ON f.league_id = l.league_id AND f.season = l.season
LEFT JOIN dim_teams h ON f.home_team_id = h.team_id
LEFT JOIN dim_teams a ON f.away_team_id = a.team_id
