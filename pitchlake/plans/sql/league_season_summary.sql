-- needs: stg_fixtures
WITH b AS (
    SELECT *, match_status IN ('FT', 'AET', 'PEN') AND home_score IS NOT NULL
              AND away_score IS NOT NULL AS played
    FROM stg_fixtures WHERE league_id IS NOT NULL AND season IS NOT NULL
)
SELECT league_id, season, count(*) AS matches,
       count(*) FILTER (WHERE played) AS played,
       count(*) FILTER (WHERE match_status = 'PST') AS postponed,
       CAST(coalesce(sum(home_score + away_score) FILTER (WHERE played), 0) AS BIGINT) AS goals,
       CASE WHEN count(*) FILTER (WHERE played) > 0 THEN
           sum(home_score + away_score) FILTER (WHERE played) / count(*) FILTER (WHERE played) END AS avg_goals,
       CASE WHEN count(*) FILTER (WHERE played) > 0 THEN
           count(*) FILTER (WHERE played AND home_score > away_score) / count(*) FILTER (WHERE played) END
           AS home_win_share,
       min(match_date) AS first_match, max(match_date) AS last_match
FROM b
GROUP BY league_id, season
