WITH landed AS (FROM $landed_responses WHERE game_date = DATE '2026-01-10'),
bronze_snapshot AS (
    FROM main.bronze_snapshot WHERE game_date = DATE '2026-01-10'
    UNION ALL BY NAME SELECT * EXCLUDE (line_no, record_count) FROM landed
), bronze_manifest AS (
    FROM main.bronze_manifest UNION ALL BY NAME SELECT *, written_at AS ingested_at FROM landed
), leagues AS (
    SELECT league_id FROM bronze_snapshot
    UNION SELECT league_id FROM source_response WHERE game_date = DATE '2026-01-10'
), facts AS (
    SELECT league_id, 'player' AS fact FROM $upsert_player_games
    UNION ALL SELECT league_id, 'team' FROM $upsert_team_games
    UNION ALL SELECT league_id, 'game' FROM $upsert_games
)
SELECT league_id, coalesce(status, 'missing') AS status, rows_loaded, rows_rejected,
       reconciliation_status, count(*) FILTER (fact = 'player') AS fact_player_game,
       count(*) FILTER (fact = 'team') AS fact_team_game,
       count(*) FILTER (fact = 'game') AS dim_game
FROM leagues LEFT JOIN $processed_days USING (league_id) LEFT JOIN facts USING (league_id)
GROUP BY ALL
