SELECT game_id, league_id, game_date,
       (SELECT team_abbreviation FROM dim_team WHERE team_id = home_team_id) AS home_slot,
       (SELECT team_abbreviation FROM dim_team WHERE team_id = away_team_id) AS away_slot,
       home_points, away_points
FROM stg_game
WHERE is_neutral = 1 AND home_team_id IN (SELECT team_id FROM dim_team)
  AND away_team_id IN (SELECT team_id FROM dim_team)
