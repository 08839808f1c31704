WITH g AS (
    SELECT count(*) AS games, count(DISTINCT game_date) AS game_dates,
           min(game_date) AS first_date, max(game_date) AS last_date
    FROM stg_game
), p AS (
    SELECT count(*) AS player_rows, count(DISTINCT player_id) AS players FROM stg_player_game
), t AS (
    SELECT count(*) AS team_rows FROM stg_team_game
)
SELECT games, player_rows, team_rows, players, game_dates, first_date, last_date
FROM g POSITIONAL JOIN p POSITIONAL JOIN t
