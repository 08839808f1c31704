WITH form AS (
    SELECT *, count(*) OVER last_ten AS games_prior_10, sum(points) OVER last_ten AS total,
           count(points) OVER last_ten AS scored
    FROM stg_player_game
    WINDOW last_ten AS (
        PARTITION BY player_id ORDER BY game_date, game_id
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT league_id,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY total / scored DESC NULLS LAST, player_id, game_id)::INT
                              AS place,
       player_id, game_id, player_name, games_prior_10,
       round(10 * total / scored) / 10 AS avg_pts_entering, points AS pts_that_night
FROM form JOIN dim_player USING (player_id)
WHERE game_date = DATE '2026-01-16' AND games_prior_10 >= 2 QUALIFY place <= 8
