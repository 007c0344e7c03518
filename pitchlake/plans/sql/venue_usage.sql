-- needs: stg_fixtures, dim_venues
SELECT f.venue_id, v.venue_name, v.venue_city, f.matches, f.home_teams, f.first_match, f.last_match
FROM (
    SELECT venue_id, count(*) AS matches, count(DISTINCT home_team_id) AS home_teams,
           min(match_date) AS first_match, max(match_date) AS last_match
    FROM stg_fixtures WHERE venue_id IS NOT NULL GROUP BY venue_id
) f
LEFT JOIN dim_venues v ON f.venue_id = v.venue_id
