-- Every ordered pair of a game's sides.
SELECT side.*, other.team_id AS opponent_id, other.days_rest AS opponent_days_rest,
       side.days_rest - other.days_rest AS rest_edge,
       ['2+ fewer days', '1 fewer day', 'Equal rest', '1 extra day', '2+ extra days']
           [least(greatest(rest_edge, -2), 2) + 3] AS rest_advantage
FROM $mart_team_schedule_context side JOIN $mart_team_schedule_context other USING (game_id)
WHERE side.team_id <> other.team_id
