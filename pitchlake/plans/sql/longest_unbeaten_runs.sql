-- needs: team_match_results
WITH r AS (
    SELECT league_id, season, team_id, result,
           row_number() OVER w AS n,
           sum(CASE WHEN result IN ('W', 'D') THEN 0 ELSE 1 END) OVER w AS breaks_u,
           sum(CASE WHEN result = 'W' THEN 0 ELSE 1 END) OVER w AS breaks_w
    FROM team_match_results
    WHERE result IS NOT NULL AND league_id IS NOT NULL AND season IS NOT NULL AND match_date IS NOT NULL
    WINDOW w AS (PARTITION BY league_id, season, team_id ORDER BY match_date, fixture_id, side DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tot AS (SELECT league_id, season, team_id, count(*) AS played FROM r GROUP BY ALL),
ur AS (
    SELECT league_id, season, team_id, breaks_u, count(*) AS len, max(n) AS last_n
    FROM r WHERE result IN ('W', 'D') GROUP BY ALL
),
wr AS (
    SELECT league_id, season, team_id, breaks_w, count(*) AS len
    FROM r WHERE result = 'W' GROUP BY ALL
)
SELECT t.league_id, t.season, t.team_id, t.played,
       CAST(coalesce((SELECT max(len) FROM ur WHERE ur.league_id = t.league_id AND ur.season = t.season
                      AND ur.team_id = t.team_id), 0) AS INTEGER) AS longest_unbeaten,
       CAST(coalesce((SELECT max(len) FROM ur WHERE ur.league_id = t.league_id AND ur.season = t.season
                      AND ur.team_id = t.team_id AND ur.last_n = t.played), 0) AS INTEGER) AS current_unbeaten,
       CAST(coalesce((SELECT max(len) FROM wr WHERE wr.league_id = t.league_id AND wr.season = t.season
                      AND wr.team_id = t.team_id), 0) AS INTEGER) AS longest_winning
FROM tot t
