WITH incoming AS (
    SELECT player_id, player_name, team_id FROM $incoming_player_rows
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY snapshot_date DESC, league_id DESC, row_no DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM dim_player ANTI JOIN incoming USING (player_id)
