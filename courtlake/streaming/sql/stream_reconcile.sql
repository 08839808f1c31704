SELECT league_id, game_date, bronze_player_rows, bronze_team_rows, status
FROM $reconcile_dates SEMI JOIN bronze_manifest USING (league_id, game_date)
