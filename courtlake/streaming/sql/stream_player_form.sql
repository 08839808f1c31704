WITH last_ten AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS games_seen,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) AS age
    FROM stg_player_game QUALIFY age <= 10
)
SELECT player_id, games_seen, arg_min(game_id, age) AS last_game_id,
       max(game_date) AS last_game_date, count(*) AS games_last_10,
       avg(points) AS avg_points_last_10, avg(minutes) AS avg_minutes_last_10,
       avg(reb) AS avg_reb_last_10, avg(ast) AS avg_ast_last_10
FROM last_ten GROUP BY player_id, games_seen
