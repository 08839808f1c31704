SELECT *, (days_rest IS NOT DISTINCT FROM 1)::INT AS is_back_to_back
FROM (
    SELECT team_id, game_id, league_id, game_date, is_home, win, points,
           (game_date - lag(game_date) OVER team)::INT AS days_rest
    FROM stg_team_game
    WINDOW team AS (PARTITION BY team_id ORDER BY game_date, game_id)
)
