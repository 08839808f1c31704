SELECT league_id, game_date, endpoint, ingested_at, record_count, byte_count, sha256,
       count(*) OVER (PARTITION BY league_id) AS league_snapshots,
       count(DISTINCT game_date) OVER (PARTITION BY league_id) AS league_game_dates
FROM $latest_manifest_lines
