WITH team AS (
    SELECT game_id, team_id, unnest(['points', 'reb', 'ast']) AS stat,
           unnest([points, reb, ast]) AS team_value
    FROM stg_team_game
), player AS (
    SELECT game_id, team_id, player_id, unnest(['points', 'reb', 'ast']) AS stat,
           unnest([points, reb, ast]) AS figure
    FROM stg_player_game
)
SELECT game_id, team_id, stat, team_value, coalesce(sum(figure), 0)::BIGINT AS player_sum,
       team_value - player_sum AS difference, count(player_id) AS player_rows,
       count(player_id) - count(figure) AS null_rows
FROM team LEFT JOIN player USING (game_id, team_id, stat)
GROUP BY game_id, team_id, stat, team_value HAVING difference <> 0
