WITH days AS (
    SELECT league_id, game_date, arg_max(season, file_path) AS season
    FROM main.bronze_snapshot WHERE endpoint = 'leaguegamelog_team' GROUP BY ALL
), bronze_snapshot AS (
    FROM main.bronze_snapshot SEMI JOIN days USING (league_id, game_date)
)
SELECT league_id, season, min(game_date) AS first_game_date, max(game_date) AS last_game_date,
       count(*) AS game_dates, count(*) FILTER (status <> 'success') AS unloaded_dates,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
       coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
       count(*) FILTER (passed) AS reconciliation_passed,
       coalesce(list(game_date ORDER BY game_date) FILTER (NOT passed), []) AS reconciliation_failed
FROM days JOIN $first_processed_days USING (league_id, game_date)
GROUP BY league_id, season
