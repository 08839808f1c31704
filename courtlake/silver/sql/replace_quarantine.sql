SELECT reject_id::VARCHAR AS origin_id, 'kept' AS origin, league_id, game_date, endpoint, reason
FROM rejected_record ANTI JOIN (FROM $latest_snapshots WHERE loadable) USING (league_id, game_date)
UNION ALL
SELECT file_path || '#' || row_no, 'new', league_id, snapshot_date, endpoint, reason
FROM $loadable_rows WHERE reason IS NOT NULL
