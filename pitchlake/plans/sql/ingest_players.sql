-- needs: accepted_elements
SELECT request_id, CAST(position AS INTEGER) AS position, season, league_id, page, ingestion_date,
       TRY_CAST(json_extract_string(e, '$.player.id') AS BIGINT) AS player_id,
       CAST(CASE WHEN json_type(e, '$.statistics') = 'ARRAY'
                 THEN json_array_length(e, '$.statistics') ELSE 0 END AS INTEGER) AS stat_entries
FROM accepted_elements
WHERE endpoint = 'players'
