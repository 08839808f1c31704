SELECT game_id, team_id, opponent_id, game_date, win, days_rest, opponent_days_rest, rest_edge
FROM $rest_pairs
