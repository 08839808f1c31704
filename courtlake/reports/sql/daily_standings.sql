WITH records AS (
    SELECT d.league_id, d.game_date, t.team_id,
           count(*) FILTER (win = 1) AS wins, count(*) FILTER (win = 0) AS losses,
           wins / nullif(wins + losses, 0) AS win_rate
    FROM (SELECT DISTINCT league_id, game_date FROM stg_team_game) d
    JOIN (SELECT DISTINCT league_id, team_id FROM stg_team_game) t USING (league_id)
    LEFT JOIN stg_team_game g
        ON g.league_id = d.league_id AND g.team_id = t.team_id AND g.game_date < d.game_date
    GROUP BY d.league_id, d.game_date, t.team_id
)
SELECT *,
       rank() OVER (
           PARTITION BY league_id, game_date ORDER BY win_rate DESC NULLS LAST)::INT AS place
FROM records
