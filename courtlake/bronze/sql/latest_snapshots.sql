WITH latest AS (
    SELECT league_id, game_date, endpoint, max(file_path) AS file_path,
           arg_max(season, file_path) AS season, arg_max(written_at, file_path) AS written_at,
           count(*) AS snapshots, count(DISTINCT payload) AS distinct_payloads,
           arg_max(readable, file_path) AS readable
    FROM $opened_snapshots
    GROUP BY league_id, game_date, endpoint
)
SELECT *, sum(readable::INT) OVER (PARTITION BY league_id, game_date) = 2 AS loadable FROM latest
