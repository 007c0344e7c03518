-- needs:
WITH p AS (
    SELECT *,
        CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
             THEN json(body) END AS j
    FROM api_responses
),
e AS (
    SELECT *, json_extract(j, '$.errors') AS errs FROM p
)
SELECT *,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http'
         WHEN j IS NULL THEN 'unparseable'
         WHEN NOT (errs IS NULL OR json_type(errs) = 'NULL'
                   OR (json_type(errs) = 'ARRAY' AND json_array_length(errs) = 0)
                   OR (json_type(errs) = 'OBJECT' AND len(json_keys(errs)) = 0)) THEN 'api_error'
    END AS reason
FROM e
