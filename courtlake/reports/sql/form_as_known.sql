WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS n
    FROM stg_player_game LEFT JOIN (
        SELECT league_id, logical_date AS game_date, min(finished_at) AS known_at
        FROM load_run WHERE status = 'success' GROUP BY ALL) USING (league_id, game_date)
), known AS (
    SELECT a.player_id, a.game_id, a.game_date, a.n, b.n AS earlier, b.points, b.minutes, b.reb, b.ast
    FROM lines a LEFT JOIN lines b ON a.player_id = b.player_id AND b.game_date < a.game_date
        AND b.known_at < a.game_date + INTERVAL 12 HOUR
    QUALIFY row_number() OVER (PARTITION BY a.player_id, a.n ORDER BY b.n DESC) <= 10
)
SELECT player_id, game_id, game_date, count(earlier) AS known_games,
       avg(points) AS avg_points_known, avg(minutes) AS avg_minutes_known,
       avg(reb) AS avg_reb_known, avg(ast) AS avg_ast_known,
       least(n - 1, 10) - count(*) FILTER (earlier >= n - 10) AS unavailable_games
FROM known GROUP BY player_id, game_id, game_date, n
