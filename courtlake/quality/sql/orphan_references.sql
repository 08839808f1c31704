WITH used AS (
    SELECT 'stg_player_game.game_id' AS reference_name, game_id AS id, 'game' AS parent
    FROM stg_player_game
    UNION ALL SELECT 'stg_team_game.game_id', game_id, 'game' FROM stg_team_game
    UNION ALL SELECT 'stg_player_game.player_id', player_id::VARCHAR, 'player' FROM stg_player_game
    UNION ALL SELECT 'stg_player_game.team_id', team_id::VARCHAR, 'team' FROM stg_player_game
    UNION ALL SELECT 'stg_team_game.team_id', team_id::VARCHAR, 'team' FROM stg_team_game
    UNION ALL SELECT 'stg_game.home_team_id', home_team_id::VARCHAR, 'team' FROM stg_game
    UNION ALL SELECT 'stg_game.away_team_id', away_team_id::VARCHAR, 'team' FROM stg_game
    UNION ALL SELECT 'dim_player.team_id', team_id::VARCHAR, 'team' FROM dim_player
), known AS (
    SELECT game_id AS id, 'game' AS parent FROM stg_game
    UNION ALL SELECT player_id::VARCHAR, 'player' FROM dim_player
    UNION ALL SELECT team_id::VARCHAR, 'team' FROM dim_team
)
SELECT reference_name, id AS missing_id, count(*) AS row_count
FROM used ANTI JOIN known USING (id, parent)
WHERE id IS NOT NULL GROUP BY ALL
