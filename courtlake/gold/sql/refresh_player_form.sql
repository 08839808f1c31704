WITH merged AS $upsert_player_games, starts AS (
    SELECT player_id, min(game_date) AS first_date
    FROM (FROM merged UNION ALL FROM stg_player_game)
    SEMI JOIN $incoming_player_rows USING (game_id, player_id)
    GROUP BY player_id
)
SELECT form.*
FROM (WITH stg_player_game AS (FROM merged) FROM $mart_player_form) form
JOIN starts USING (player_id)
WHERE game_date >= first_date
