SELECT league_id, logical_date AS game_date, max(started_at) AS last_success_at
FROM load_run WHERE status = 'success' GROUP BY ALL
