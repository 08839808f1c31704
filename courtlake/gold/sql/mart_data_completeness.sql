WITH per_game AS (
    SELECT *, (SELECT count(*) FROM stg_team_game t WHERE t.game_id = g.game_id) AS sides
    FROM stg_game g
)
SELECT league_id, game_date, count(*) AS games, sum(sides)::BIGINT AS team_game_rows,
       2 * games AS expected_team_game_rows,
       if(team_game_rows = 2 * games, 'complete', 'incomplete') AS status
FROM per_game GROUP BY league_id, game_date
