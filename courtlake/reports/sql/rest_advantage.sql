SELECT rest_advantage, 100 * avg(win) AS win_pct, count(*) AS team_games, min(rest_edge) AS sort_key
FROM $rest_pairs WHERE rest_edge IS NOT NULL GROUP BY rest_advantage
