WITH attempts AS (
    SELECT *, status = 'success' AS ok,
           row_number() OVER (PARTITION BY league_id, logical_date, status
                              ORDER BY started_at DESC, run_id DESC) AS recency
    FROM load_run
)
SELECT league_id, date_trunc('month', logical_date)::DATE AS month, count(*) AS runs,
       count(*) FILTER (ok) AS successes, count(*) FILTER (status = 'failed') AS failures,
       count(*) FILTER (finished_at IS NULL) AS unfinished,
       count(*) FILTER (ok AND recency = 1) AS loaded_dates,
       count(*) FILTER (ok AND recency = 2) AS replayed_dates,
       coalesce(sum(rows_loaded) FILTER (ok AND recency = 1), 0)::BIGINT AS rows_loaded,
       coalesce(sum(rows_rejected) FILTER (ok AND recency = 1), 0)::BIGINT AS rows_rejected,
       median((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (ok) AS median_seconds
FROM attempts GROUP BY 1, 2
