WITH totals AS (
    SELECT count(*) AS dates, count(*) FILTER (status = 'complete') AS complete,
           coalesce(sum(games), 0) AS games, coalesce(sum(team_game_rows), 0) AS sides
    FROM $mart_data_completeness
)
SELECT unnest(['Game dates loaded', 'Complete game dates', 'Incomplete game dates', 'Games loaded',
               'Expected team game rows', 'Actual team game rows']) AS check_name,
       unnest([dates, complete, dates - complete, games, 2 * games, sides])::BIGINT AS result,
       dates = complete AS all_complete
FROM totals
