SELECT player_id, game_id, game_date,
       count(*) OVER one_week AS games_prior_7d,
       coalesce(sum(minutes) OVER one_week, 0) AS minutes_prior_7d,
       count(*) OVER four_weeks AS games_prior_28d,
       coalesce(sum(minutes) OVER four_weeks, 0) AS minutes_prior_28d,
       if(minutes_prior_28d > 0, 4 * minutes_prior_7d / minutes_prior_28d, NULL) AS load_ratio
FROM stg_player_game
WINDOW one_week AS (PARTITION BY player_id ORDER BY game_date
                    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       four_weeks AS (PARTITION BY player_id ORDER BY game_date
                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
