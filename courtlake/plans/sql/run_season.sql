WITH seasons AS $season_landing_verdicts, landed AS (
    SELECT concat_ws(' ', season, league_id, endpoint, row_date) AS file_path, league_id, season,
           endpoint, row_date AS game_date, TIMESTAMP '2026-01-01' AS written_at,
           json_object('resultSets', [json_object(
               'headers', any_value(headers), 'rowSet', list(raw_row ORDER BY row_no))]) AS payload,
           count(*) AS record_count
    FROM $response_rows SEMI JOIN $ingest_season_responses USING (response_id)
    WHERE row_date IS NOT NULL GROUP BY league_id, season, endpoint, row_date
), bronze_snapshot AS (
    SELECT * EXCLUDE (record_count) FROM landed
), bronze_manifest AS (
    SELECT *, written_at AS ingested_at, season AS line_no FROM landed
), totals AS (
    SELECT league_id, season, min(game_date) AS first_game_date, max(game_date) AS last_game_date,
           count(game_date) AS game_dates, coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
           coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected, undated_rows,
           count(*) FILTER (passed) AS reconciliation_passed,
           coalesce(list(game_date ORDER BY game_date) FILTER (NOT passed), [])
               AS reconciliation_failed
    FROM (SELECT league_id, season, undated_rows FROM seasons WHERE status = 'accepted')
    LEFT JOIN (SELECT DISTINCT league_id, season, game_date FROM landed) USING (league_id, season)
    LEFT JOIN $first_processed_days USING (league_id, game_date)
    GROUP BY league_id, season, undated_rows
)
SELECT league_id, season, status, totals.* EXCLUDE (league_id, season)
FROM seasons LEFT JOIN totals USING (league_id, season)
