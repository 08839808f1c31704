WITH checks AS (
    SELECT league_id, game_date,
           unnest(['player_rows_accounted_for', 'team_rows_accounted_for',
                   'two_team_rows_per_game']) AS check_name,
           unnest([bronze_player_rows, bronze_team_rows, 2 * games]) AS expected,
           unnest([player_games + rejected, team_games, team_games]) AS actual
    FROM $reconcile_dates
)
SELECT * FROM checks WHERE expected IS DISTINCT FROM actual
