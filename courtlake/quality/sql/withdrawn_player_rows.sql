SELECT game_id, player_id, league_id, game_date, team_id, points, file_path
FROM stg_player_game
JOIN (FROM $latest_snapshots WHERE loadable AND endpoint = 'leaguegamelog_player')
    USING (league_id, game_date)
ANTI JOIN $incoming_player_rows USING (game_id, player_id)
