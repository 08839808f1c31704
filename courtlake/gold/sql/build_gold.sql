SELECT 'fact_player_game' AS table_name, count(*) AS row_count FROM stg_player_game
UNION ALL SELECT 'fact_team_game', count(*) FROM stg_team_game
UNION ALL SELECT 'dim_game', count(*) FROM stg_game
UNION ALL SELECT 'dim_player', count(*) FROM dim_player
UNION ALL SELECT 'dim_team', count(*) FROM dim_team
UNION ALL SELECT 'mart_player_form', count(*) FROM $mart_player_form
UNION ALL SELECT 'mart_team_schedule_context', count(*) FROM $mart_team_schedule_context
UNION ALL SELECT 'mart_data_completeness', count(*) FROM $mart_data_completeness
