-- Each game is joined to the player's ten games before it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS n
    FROM stg_player_game
), looking_back AS (
    SELECT *, n - unnest(range(1, 11)) AS earlier_n FROM numbered
)
SELECT own.player_id, own.game_id, own.league_id, own.game_date, own.points, own.minutes,
       count(earlier.n) AS games_prior_10,
       avg(earlier.points) AS avg_points_prior_10, avg(earlier.minutes) AS avg_minutes_prior_10,
       avg(earlier.reb) AS avg_reb_prior_10, avg(earlier.ast) AS avg_ast_prior_10
FROM looking_back own
LEFT JOIN numbered earlier ON earlier.player_id = own.player_id AND earlier.n = own.earlier_n
GROUP BY ALL
