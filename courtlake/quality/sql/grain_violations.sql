SELECT 'two_team_rows' AS rule, game_id, '' AS member, count(*) AS row_count
FROM stg_team_game GROUP BY game_id HAVING count(*) <> 2
UNION ALL
SELECT 'player_key', game_id, player_id::VARCHAR, count(*)
FROM $incoming_player_rows GROUP BY game_id, player_id HAVING count(*) > 1
UNION ALL
SELECT 'team_key', game_id, team_id::VARCHAR, count(*)
FROM $incoming_team_rows GROUP BY game_id, team_id HAVING count(*) > 1
