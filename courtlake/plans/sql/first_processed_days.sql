-- The processed days of a warehouse whose stored tables start out empty.
WITH stg_player_game AS (FROM main.stg_player_game LIMIT 0),
     stg_team_game AS (FROM main.stg_team_game LIMIT 0),
     stg_game AS (FROM main.stg_game LIMIT 0),
     rejected_record AS (FROM main.rejected_record LIMIT 0)
SELECT *, reconciliation_status IS NOT DISTINCT FROM 'pass' AS passed FROM $processed_days
