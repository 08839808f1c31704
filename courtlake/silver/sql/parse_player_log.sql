SELECT file_path, row_no, league_id, game_id, player_id, player_name, team_id, team_abbreviation,
       team_name, game_date, minutes, stats.*
FROM $judged_rows
WHERE reason IS NULL AND endpoint = 'leaguegamelog_player'
