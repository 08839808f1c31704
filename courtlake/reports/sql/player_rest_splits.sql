SELECT player_id, if(days_rest > 2, '3+', days_rest::VARCHAR) AS rest, count(*) AS games,
       avg(p.points) AS avg_points, avg(p.minutes) AS avg_minutes,
       count(p.points + avg_points_prior_10) AS comparable_games,
       sum(p.points) FILTER (avg_points_prior_10 IS NOT NULL)::BIGINT AS actual_points,
       sum(avg_points_prior_10) FILTER (p.points IS NOT NULL) AS expected_points
FROM stg_player_game p
JOIN $mart_player_form USING (game_id, player_id)
JOIN $mart_team_schedule_context USING (game_id, team_id)
WHERE days_rest IS NOT NULL GROUP BY 1, 2
