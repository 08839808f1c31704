-- The judged rows of the latest snapshots of loadable league days.
SELECT * FROM $judged_rows
WHERE file_path IN (SELECT file_path FROM $latest_snapshots WHERE loadable)
