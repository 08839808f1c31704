WITH team_days AS (
    SELECT team_id, game_date,
           (SELECT arg_max(e.game_id, (e.game_date, e.game_id)) FROM stg_team_game e
            WHERE e.team_id = t.team_id AND e.game_date < t.game_date) AS roster_game_id
    FROM (SELECT DISTINCT team_id, game_date FROM stg_team_game) t
), rostered AS (
    SELECT d.*, p.player_id,
           (SELECT list_avg(list(e.points ORDER BY e.game_date DESC, e.game_id DESC)[1:10])
            FROM stg_player_game e
            WHERE e.player_id = p.player_id AND e.game_date < d.game_date) AS form
    FROM team_days d
    LEFT JOIN stg_player_game p ON p.game_id = roster_game_id AND p.team_id = d.team_id
)
SELECT team_id, game_id, game_date, roster_game_id, count(player_id) AS roster_size,
       count(form) AS players_with_form, sum(form) AS roster_points, max(form) AS best_form
FROM stg_team_game JOIN rostered USING (team_id, game_date) GROUP BY ALL
