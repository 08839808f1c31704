WITH lines AS (SELECT league_id, game_date, count(*) AS n FROM stg_player_game GROUP BY ALL)
SELECT league_id, date_trunc('month', game_date)::DATE AS month,
       strftime(game_date, '%b') AS month_label, sum(games)::BIGINT AS games,
       coalesce(sum(n), 0)::BIGINT AS player_rows, count(*) AS game_dates,
       count(*) FILTER (status = 'complete') AS complete_dates
FROM $mart_data_completeness LEFT JOIN lines USING (league_id, game_date) GROUP BY 1, 2, 3
