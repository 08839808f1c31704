-- What the audit must find for a mart that does not leak.
WITH past AS (
    SELECT league_id, lag(game_id) OVER player IS NULL AS is_first,
           lead(game_id) OVER player IS NULL AS is_last
    FROM stg_player_game WHERE game_date <= DATE '2026-01-16'
    WINDOW player AS (PARTITION BY player_id ORDER BY game_date, game_id)
)
SELECT league_id, count(*) AS rows_checked, count(*) FILTER (is_last) AS blinded_rows,
       0::BIGINT AS changed_rows, count(*) FILTER (is_first) AS first_games,
       0::BIGINT AS first_games_with_form, true AS passed
FROM past GROUP BY league_id
