WITH stored AS (
    SELECT league_id, game_date, 'leaguegamelog_player' AS endpoint FROM stg_player_game
    UNION ALL SELECT league_id, game_date, 'leaguegamelog_team' FROM stg_team_game
)
SELECT league_id, game_date, endpoint, record_count AS bronze_rows,
       coalesce(s.n, 0) AS stored_rows, coalesce(r.n, 0) AS rejected_rows,
       bronze_rows - stored_rows - rejected_rows AS gap,
       CASE WHEN last_success_at IS NULL THEN 'never_loaded'
            WHEN last_success_at < ingested_at THEN 'stale_load'
            WHEN gap > 0 THEN 'rows_lost' ELSE 'surplus_rows' END AS cause
FROM $latest_manifest_lines
LEFT JOIN (SELECT league_id, game_date, endpoint, count(*) AS n FROM stored GROUP BY ALL) s
    USING (league_id, game_date, endpoint)
LEFT JOIN (SELECT league_id, game_date, endpoint, count(*) AS n FROM rejected_record GROUP BY ALL) r
    USING (league_id, game_date, endpoint)
LEFT JOIN $last_successes USING (league_id, game_date)
WHERE gap <> 0
