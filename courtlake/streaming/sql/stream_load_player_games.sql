SELECT game_id, player_id, team_id, league_id, game_date, minutes, stats.*, file_path
FROM $judged_rows WHERE reason IS NULL AND endpoint = 'leaguegamelog_player'
QUALIFY row_number() OVER (
    PARTITION BY game_id, player_id
    ORDER BY snapshot_date DESC, league_id DESC, file_path DESC, row_no DESC) = 1
