SELECT league_id, stat, count(*) AS player_rows, count(figure) AS known_rows,
       known_rows / player_rows AS known_share
FROM stg_player_game UNPIVOT INCLUDE NULLS (figure FOR stat IN (
    minutes, points, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf,
    plus_minus))
GROUP BY league_id, stat
