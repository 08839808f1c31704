WITH g AS (
    SELECT league_id, count(*) AS games, count(DISTINCT game_date) AS game_dates,
           min(game_date) AS first_date, max(game_date) AS last_date
    FROM stg_game GROUP BY league_id
), edges AS (
    SELECT league_id, rest_advantage, round(1000 * sum(win) / count(win)) / 10 AS win_pct,
           count(*) AS team_games, min(rest_edge) AS sort_key
    FROM $rest_pairs WHERE rest_edge IS NOT NULL GROUP BY league_id, rest_advantage
)
SELECT league_id, games,
       (SELECT count(*) FROM stg_player_game WHERE league_id = g.league_id) AS player_rows,
       (SELECT count(*) FROM stg_team_game WHERE league_id = g.league_id) AS team_rows,
       (SELECT count(DISTINCT player_id)
           FROM stg_player_game WHERE league_id = g.league_id) AS players,
       game_dates, first_date, last_date,
       (SELECT coalesce(list(struct_pack(player_name, team, games, ppg, total_points)
           ORDER BY place), [])
        FROM $scoring_leaders WHERE league_id = g.league_id) AS scoring_leaders,
       (SELECT coalesce(list(struct_pack(rest_advantage, win_pct, team_games)
           ORDER BY sort_key), [])
        FROM edges WHERE league_id = g.league_id) AS rest_results
FROM g
