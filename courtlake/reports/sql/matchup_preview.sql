WITH context AS (
    SELECT team_id, game_id, days_rest, avg_margin_prior_10
    FROM $mart_team_schedule_context JOIN $team_form USING (team_id, game_id)
), meetings AS (
    SELECT g.game_id, g.home_team_id, g.away_team_id, e.game_id AS earlier_id,
           CASE sign(e.home_points - e.away_points)
               WHEN 1 THEN e.home_team_id WHEN -1 THEN e.away_team_id END AS winner
    FROM stg_game g LEFT JOIN stg_game e
        ON list_sort([e.home_team_id, e.away_team_id]) = list_sort([g.home_team_id, g.away_team_id])
        AND e.game_date < g.game_date
), records AS (
    SELECT game_id, count(earlier_id) AS prior_meetings,
           count(*) FILTER (winner = home_team_id) AS home_team_wins,
           count(*) FILTER (winner = away_team_id) AS away_team_wins
    FROM meetings GROUP BY game_id
)
SELECT g.game_id, game_date, home_team_id, away_team_id,
       h.days_rest AS home_days_rest, a.days_rest AS away_days_rest,
       h.avg_margin_prior_10 AS home_margin_prior_10, a.avg_margin_prior_10 AS away_margin_prior_10,
       prior_meetings, home_team_wins, away_team_wins
FROM stg_game g JOIN records USING (game_id)
LEFT JOIN context h ON h.game_id = g.game_id AND h.team_id = home_team_id
LEFT JOIN context a ON a.game_id = g.game_id AND a.team_id = away_team_id
