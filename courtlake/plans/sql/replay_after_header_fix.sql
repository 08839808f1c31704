WITH loadable AS (FROM $latest_snapshots WHERE loadable), first_load AS (
    SELECT file_path, count(*) AS raw_rows, count(reason) AS rejected FROM $judged_rows GROUP BY ALL
), repaired AS (
    SELECT file_path, league_id, season, endpoint, game_date,
           json_object('resultSets', [json_object('rowSet', entries, 'headers', [
               CASE upper(name) WHEN 'TO' THEN 'TOV' WHEN 'POINTS' THEN 'PTS' ELSE upper(name) END
               FOR name IN headers])]) AS payload
    FROM $opened_snapshots WHERE readable
), second_load AS (
    WITH bronze_snapshot AS (FROM repaired)
    SELECT file_path, count(reason) AS rejected FROM $judged_rows GROUP BY ALL
)
SELECT league_id, game_date, endpoint, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(first_load.rejected, 0) AS rejected_before,
       coalesce(second_load.rejected, 0) AS rejected_after,
       rejected_before - rejected_after AS recovered
FROM loadable LEFT JOIN first_load USING (file_path) LEFT JOIN second_load USING (file_path)
