-- needs: stg_players
SELECT * FROM (
    SELECT league_name, league_season,
           CAST(row_number() OVER (PARTITION BY league_name, league_season
                ORDER BY goals DESC, player_id ASC NULLS LAST, team_id ASC NULLS LAST) AS INTEGER) AS rank,
           player_id, team_id, App_name, goals
    FROM stg_players
    WHERE goals IS NOT NULL AND league_name IS NOT NULL AND league_season IS NOT NULL
) WHERE rank <= 5
