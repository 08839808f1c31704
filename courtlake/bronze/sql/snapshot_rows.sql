-- The raw rows of readable snapshots.
SELECT file_path, league_id, season, endpoint, game_date, headers,
       unnest(entries) AS raw_row, (generate_subscripts(entries, 1) - 1)::INT AS row_no
FROM $opened_snapshots
WHERE readable
