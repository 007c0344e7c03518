-- needs: rotation_plan
SELECT p.plan_date, p.entity, p.league_id
FROM rotation_plan p
WHERE NOT EXISTS (
    SELECT 1 FROM (
        SELECT 'fixtures' AS entity, league_id, ingestion_date FROM fixture_feed
        UNION ALL SELECT 'players', league_id, ingestion_date FROM player_feed
        UNION ALL SELECT 'standings', league_id, ingestion_date FROM standing_feed
    ) l
    WHERE l.entity = p.entity AND l.league_id = p.league_id AND l.ingestion_date = p.plan_date
)
