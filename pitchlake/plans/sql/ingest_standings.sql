-- needs: accepted_elements
WITH s AS (
    SELECT *, CASE WHEN json_type(e, '$.league.standings') = 'ARRAY'
                   THEN CAST(json_extract(e, '$.league.standings') AS JSON[]) END AS groups_arr
    FROM accepted_elements WHERE endpoint = 'standings'
)
SELECT request_id, CAST(position AS INTEGER) AS position, season, league_id, ingestion_date,
       TRY_CAST(json_extract_string(e, '$.league.id') AS BIGINT) AS payload_league_id,
       CAST(coalesce(len(groups_arr), 0) AS INTEGER) AS groups,
       CAST(coalesce(list_sum(list_transform(groups_arr,
            lambda g: CASE WHEN json_type(g) = 'ARRAY' THEN json_array_length(g) ELSE 0 END)), 0) AS INTEGER) AS entries
FROM s
