SELECT league_id, game_date,
       min(ingested_at) FILTER (endpoint = 'leaguegamelog_player') AS player_at,
       min(ingested_at) FILTER (endpoint = 'leaguegamelog_team') AS team_at,
       if(count(DISTINCT endpoint) = 2, greatest(player_at, team_at), NULL) AS ready_at,
       CASE WHEN ready_at IS NULL THEN 'waiting'
            WHEN ready_at < game_date + INTERVAL 2 DAY THEN 'on_time' ELSE 'late' END AS status,
       count(DISTINCT file_path) AS snapshots
FROM bronze_manifest GROUP BY league_id, game_date
