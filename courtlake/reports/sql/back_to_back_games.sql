SELECT league_id,
       row_number() OVER (
           PARTITION BY league_id ORDER BY game_date, game_id, team_id)::INT AS place,
       game_id, team_id, team_abbreviation, game_date, days_rest, is_back_to_back, points, win
FROM $mart_team_schedule_context JOIN dim_team USING (team_id)
WHERE days_rest = 1 QUALIFY place <= 8
