WITH days AS (
    SELECT league_id, game_date,
           CASE WHEN count(*) < 2 THEN 'missing' WHEN bool_and(readable) THEN 'success'
                ELSE 'failed' END AS status
    FROM $latest_snapshots GROUP BY ALL
), counted AS (
    SELECT league_id, snapshot_date AS game_date, count(reason) AS rejected,
           count(*) FILTER (reason IS NULL) + count(DISTINCT player_id) FILTER (reason IS NULL)
           + count(DISTINCT team_id) FILTER (reason IS NULL AND endpoint = 'leaguegamelog_team')
               AS loaded
    FROM $loadable_rows GROUP BY league_id, snapshot_date
), paired AS (
    SELECT league_id, snapshot_date AS game_date, count(*) AS games
    FROM $derive_games GROUP BY league_id, snapshot_date
)
SELECT league_id, game_date, status,
       if(status = 'success', coalesce(loaded, 0) + coalesce(games, 0), NULL) AS rows_loaded,
       if(status = 'success', coalesce(rejected, 0), NULL) AS rows_rejected
FROM days
LEFT JOIN counted USING (league_id, game_date)
LEFT JOIN paired USING (league_id, game_date)
