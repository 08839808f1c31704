WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS n,
           row_number() OVER (
               PARTITION BY player_id, team_id ORDER BY game_date, game_id) AS for_team
    FROM stg_player_game
)
SELECT player_id, row_number() OVER career::INT AS stint_no, team_id,
       min(game_date) AS first_game_date, max(game_date) AS last_game_date, count(*) AS games,
       lead(min(game_date)) OVER career AS next_start_date
FROM numbered GROUP BY player_id, team_id, n - for_team
WINDOW career AS (PARTITION BY player_id ORDER BY min(n))
