-- needs: fct_matches
SELECT match_status, count(*) AS occurrences
FROM fct_matches
WHERE match_status IS NOT NULL
  AND match_status NOT IN ('AET', 'FT', 'PEN', 'CANC', 'ABD', '1H', '2H', 'HT', 'LIVE', 'NS', 'TBD')
GROUP BY match_status
