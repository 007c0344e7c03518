-- needs: fixture_rows
WITH daily AS (
    SELECT * FROM fixture_rows
    WHERE fixture_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fixture_id, ingestion_date
        ORDER BY match_date ASC NULLS LAST, league_id ASC NULLS LAST, season ASC NULLS LAST,
            league_name ASC NULLS LAST, league_country ASC NULLS LAST, home_team_id ASC NULLS LAST,
            home_team_name ASC NULLS LAST, away_team_id ASC NULLS LAST, away_team_name ASC NULLS LAST,
            home_score ASC NULLS LAST, away_score ASC NULLS LAST, venue_id ASC NULLS LAST,
            venue_name ASC NULLS LAST, venue_city ASC NULLS LAST, match_status ASC NULLS LAST
    ) = 1
),
v AS (
    SELECT fixture_id, ingestion_date, match_status, home_score, away_score,
           row_number() OVER w AS version,
           lag(match_status) OVER w AS prev_status,
           lag(home_score) OVER w AS prev_home,
           lag(away_score) OVER w AS prev_away
    FROM daily
    WINDOW w AS (PARTITION BY fixture_id ORDER BY ingestion_date)
)
SELECT fixture_id, ingestion_date, CAST(version AS INTEGER) AS version, match_status, home_score, away_score,
       version = 1 OR match_status IS DISTINCT FROM prev_status OR home_score IS DISTINCT FROM prev_home
           OR away_score IS DISTINCT FROM prev_away AS changed
FROM v
