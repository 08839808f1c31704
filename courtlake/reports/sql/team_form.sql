WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS n,
           n - row_number() OVER (PARTITION BY team_id, win ORDER BY game_date, game_id) AS run
    FROM stg_team_game
), streaks AS (
    SELECT *, CASE win WHEN 1 THEN 1 WHEN 0 THEN -1 ELSE 0 END
              * row_number() OVER (PARTITION BY team_id, win, run ORDER BY n) AS streak_after
    FROM numbered
)
SELECT team_id, game_id, game_date, count(*) OVER last_ten AS games_prior_10,
       avg(win) OVER last_ten AS win_rate_prior_10,
       avg(points) OVER last_ten AS avg_points_prior_10,
       avg(plus_minus) OVER last_ten AS avg_margin_prior_10,
       lag(streak_after, 1, 0) OVER (PARTITION BY team_id ORDER BY n)::INT AS streak_entering
FROM streaks
WINDOW last_ten AS (PARTITION BY team_id ORDER BY n ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
