WITH incoming AS (
    SELECT game_id, team_id, league_id, game_date, is_home, win, stats.*
    FROM $incoming_team_rows
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id ORDER BY snapshot_date DESC, league_id DESC, row_no DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM stg_team_game ANTI JOIN incoming USING (game_id, team_id)
