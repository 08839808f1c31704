SELECT file_path, row_no, league_id, game_id, team_id, team_abbreviation, team_name, season_id,
       game_date, is_home, win, stats.*
FROM $judged_rows
WHERE reason IS NULL AND endpoint = 'leaguegamelog_team'
