WITH bronze_snapshot AS (SELECT * EXCLUDE (line_no, record_count) FROM $landed_responses),
     stg_player_game AS (FROM main.stg_player_game LIMIT 0),
     stg_team_game AS (FROM main.stg_team_game LIMIT 0),
     stg_game AS (FROM main.stg_game LIMIT 0),
     rejected_record AS (FROM main.rejected_record LIMIT 0),
     players AS $upsert_player_games, teams AS $upsert_team_games, games AS $upsert_games,
     outcomes AS $load_silver
SELECT 'bronze_manifest' AS table_name, count(*) AS row_count FROM bronze_snapshot
UNION ALL SELECT unnest(['stg_player_game', 'fact_player_game', 'mart_player_form']), count(*)
          FROM players
UNION ALL SELECT unnest(['stg_team_game', 'fact_team_game', 'mart_team_schedule_context']), count(*)
          FROM teams
UNION ALL SELECT unnest(['stg_game', 'dim_game']), count(*) FROM games
UNION ALL SELECT 'mart_data_completeness', count(DISTINCT (league_id, game_date)) FROM games
UNION ALL SELECT 'dim_player', count(DISTINCT player_id) FROM players
UNION ALL SELECT 'dim_team', count(DISTINCT team_id) FROM teams
UNION ALL SELECT 'rejected_record', count(*) FROM $replace_quarantine
UNION ALL SELECT 'load_run', count(*) FROM outcomes
UNION ALL SELECT 'reconciliation_report', count(*) FROM outcomes WHERE status = 'success'
