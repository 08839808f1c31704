SELECT game_id, team_id,
       if(team_id = home_team_id, 1, -1) * (home_points::BIGINT - away_points) AS score_margin,
       win, plus_minus, win IS NULL AND score_margin IS NOT NULL AS win_missing,
       coalesce(win <> (score_margin > 0)::INT, false) AS win_conflicts,
       coalesce(plus_minus <> score_margin, false) AS margin_conflicts
FROM stg_team_game JOIN stg_game USING (game_id)
WHERE (team_id = home_team_id) <> (team_id = away_team_id)
  AND (win_missing OR win_conflicts OR margin_conflicts)
