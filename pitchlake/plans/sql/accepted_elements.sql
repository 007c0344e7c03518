-- needs: judged_responses
WITH a AS (
    SELECT request_id, endpoint, league_id, season, page, attempt,
           CAST(timezone('UTC', requested_at) AS DATE) AS ingestion_date,
           CASE WHEN json_type(j, '$.response') = 'ARRAY'
                THEN CAST(json_extract(j, '$.response') AS JSON[]) END AS arr
    FROM judged_responses
    WHERE reason IS NULL
)
SELECT request_id, endpoint, league_id, season, page, attempt, ingestion_date,
       unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS position
FROM a
WHERE len(arr) > 0
