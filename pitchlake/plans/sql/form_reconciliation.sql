-- needs: stg_standings, team_match_results
WITH s AS (
    SELECT league_id, season, team_id, form AS feed_form, ingestion_date
    FROM stg_standings
    WHERE league_id IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL
),
c AS (
    SELECT s.league_id, s.season, s.team_id, s.ingestion_date, r.result,
           row_number() OVER (PARTITION BY s.league_id, s.season, s.team_id, s.ingestion_date
                              ORDER BY r.match_date DESC, r.fixture_id DESC, r.side ASC) AS rn
    FROM s JOIN team_match_results r
      ON r.league_id = s.league_id AND r.season = s.season AND r.team_id = s.team_id
     AND r.match_date < CAST(s.ingestion_date AS TIMESTAMP)
    WHERE r.result IS NOT NULL AND r.match_date IS NOT NULL
),
f AS (
    SELECT league_id, season, team_id, ingestion_date,
           string_agg(result, '' ORDER BY rn) AS computed_form
    FROM c WHERE rn <= 5 GROUP BY ALL
)
SELECT s.league_id, s.season, s.team_id, s.feed_form, f.computed_form,
       s.feed_form IS NOT DISTINCT FROM f.computed_form AS agrees
FROM s LEFT JOIN f USING (league_id, season, team_id, ingestion_date)
