WITH labelled AS (
    SELECT *, strftime(game_date, '%Y-%m') AS period, if(is_home = 1, 'home', 'away') AS side,
           ['0', '1', '2+'][1 + least(2, count(*) OVER (
               PARTITION BY team_id ORDER BY game_date
               RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))] AS recent
    FROM stg_team_game
)
SELECT coalesce(period, 'all') AS month, coalesce(side, 'all') AS venue,
       coalesce(recent, 'all') AS density, count(*) AS team_games, 100 * avg(win) AS win_pct,
       avg(points) AS avg_points, avg(plus_minus) AS avg_margin
FROM labelled GROUP BY CUBE (period, side, recent) HAVING count(*) > 0
