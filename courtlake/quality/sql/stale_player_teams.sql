WITH last_game AS (
    SELECT * FROM stg_player_game
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) = 1
)
SELECT player_id, p.team_id AS recorded_team_id, g.team_id AS latest_team_id,
       game_id AS last_game_id, game_date AS last_game_date
FROM dim_player p JOIN last_game g USING (player_id)
WHERE p.team_id IS DISTINCT FROM g.team_id
