WITH incoming AS (
    SELECT * EXCLUDE (snapshot_date) FROM $derive_games
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY snapshot_date DESC, league_id DESC) = 1
)
SELECT * FROM stg_game ANTI JOIN incoming USING (game_id)
UNION ALL BY NAME
SELECT * FROM incoming
