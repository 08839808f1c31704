WITH spans AS (
    SELECT league_id, team_id, player_id, min(game_date) AS first_date, max(game_date) AS last_date
    FROM stg_player_game GROUP BY ALL
), games AS (
    SELECT s.league_id, s.team_id, s.player_id, t.game_id, t.win, t.plus_minus,
           p.player_id IS NOT NULL AS played
    FROM spans s
    LEFT JOIN stg_team_game t ON (t.league_id, t.team_id) = (s.league_id, s.team_id)
        AND t.game_date BETWEEN first_date AND last_date
    LEFT JOIN stg_player_game p
        ON p.game_id = t.game_id AND p.team_id = t.team_id AND p.player_id = s.player_id
)
SELECT league_id, team_id, player_id,
       count(game_id) FILTER (played) AS games_with,
       count(game_id) FILTER (NOT played) AS games_without,
       avg(win) FILTER (played) AS win_rate_with, avg(win) FILTER (NOT played) AS win_rate_without,
       avg(plus_minus) FILTER (played) AS avg_margin_with,
       avg(plus_minus) FILTER (NOT played) AS avg_margin_without
FROM games GROUP BY ALL
