-- needs: fct_matches
SELECT fixture_key, fixture_id, home_score, away_score
FROM fct_matches
WHERE home_score < 0 OR away_score < 0
