-- needs: judged_responses
WITH ok AS (
    SELECT endpoint, league_id, season, CAST(timezone('UTC', requested_at) AS DATE) AS request_date, page,
           coalesce(TRY_CAST(json_extract_string(j, '$.paging.total') AS BIGINT), 1) AS total
    FROM judged_responses WHERE reason IS NULL
),
totals AS (
    SELECT endpoint, league_id, season, request_date, max(total) AS total
    FROM ok WHERE page = 1 GROUP BY ALL
),
wanted AS (
    SELECT endpoint, league_id, season, request_date, unnest(range(2, total + 1)) AS page
    FROM totals WHERE total >= 2
)
SELECT w.endpoint, w.league_id, w.season, w.request_date, CAST(w.page AS BIGINT) AS page
FROM wanted w
WHERE NOT EXISTS (
    SELECT 1 FROM ok o WHERE o.endpoint = w.endpoint AND o.league_id = w.league_id
      AND o.season = w.season AND o.request_date = w.request_date AND o.page = w.page
)
