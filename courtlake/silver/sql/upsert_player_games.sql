WITH incoming AS (
    SELECT game_id, player_id, team_id, league_id, game_date, minutes, stats.*
    FROM $incoming_player_rows
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id
        ORDER BY snapshot_date DESC, league_id DESC, row_no DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM stg_player_game ANTI JOIN incoming USING (game_id, player_id)
