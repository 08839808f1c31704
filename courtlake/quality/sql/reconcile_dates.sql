WITH facts AS (
    SELECT league_id, game_date, endpoint AS origin, record_count FROM $latest_manifest_lines
    UNION ALL SELECT league_id, game_date, 'game', NULL FROM stg_game
    UNION ALL SELECT league_id, game_date, 'team', NULL FROM stg_team_game
    UNION ALL SELECT league_id, game_date, 'player', NULL FROM stg_player_game
    UNION ALL SELECT league_id, game_date, 'reject', NULL FROM rejected_record
)
SELECT league_id, game_date,
       max(record_count) FILTER (origin = 'leaguegamelog_player') AS bronze_player_rows,
       max(record_count) FILTER (origin = 'leaguegamelog_team') AS bronze_team_rows,
       count(*) FILTER (origin = 'game') AS games,
       count(*) FILTER (origin = 'team') AS team_games,
       count(*) FILTER (origin = 'player') AS player_games,
       count(*) FILTER (origin = 'reject') AS rejected,
       coalesce(bronze_player_rows = player_games + rejected, false) AS player_rows_accounted_for,
       coalesce(bronze_team_rows = team_games, false) AS team_rows_accounted_for,
       team_games = 2 * games AS two_team_rows_per_game,
       if(player_rows_accounted_for AND team_rows_accounted_for AND two_team_rows_per_game,
          'pass', 'fail') AS status
FROM facts WHERE game_date IS NOT NULL GROUP BY league_id, game_date
