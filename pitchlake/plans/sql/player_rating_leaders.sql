-- needs: stg_players
SELECT * FROM (
    SELECT position,
           CAST(row_number() OVER (PARTITION BY position
                ORDER BY rating DESC, player_id ASC NULLS LAST, team_id ASC NULLS LAST) AS INTEGER) AS rank,
           player_id, team_id, App_name, rating, minutes_played
    FROM stg_players
    WHERE position IS NOT NULL AND rating IS NOT NULL AND minutes_played >= 900
) WHERE rank <= 10
