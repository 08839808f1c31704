SELECT league_id, team_abbreviation AS team, sum(win)::BIGINT AS wins,
       avg(plus_minus) AS avg_margin, avg(plus_minus) >= 0 AS margin_not_negative,
       median(sum(win)::DOUBLE) OVER (PARTITION BY league_id) AS median_wins
FROM stg_team_game JOIN dim_team USING (team_id)
GROUP BY league_id, team_abbreviation
