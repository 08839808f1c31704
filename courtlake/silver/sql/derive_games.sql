WITH sides AS (
    SELECT *, count(DISTINCT is_home) OVER game = 1 AS neutral, count(*) OVER game AS size,
           row_number() OVER (game ORDER BY team_id, row_no) AS by_id,
           row_number() OVER (
               PARTITION BY league_id, snapshot_date, game_id, is_home ORDER BY row_no) AS in_side
    FROM $incoming_team_rows
    WINDOW game AS (PARTITION BY league_id, snapshot_date, game_id)
), slots AS (
    SELECT *, if(neutral, by_id - 1, is_home) AS at_home FROM sides
    WHERE if(neutral, size = 2, in_side = 1)
)
SELECT league_id, snapshot_date, game_id, h.season, h.game_date,
       h.team_id AS home_team_id, a.team_id AS away_team_id,
       h.stats.points AS home_points, a.stats.points AS away_points, h.neutral::INT AS is_neutral
FROM slots h JOIN slots a USING (league_id, snapshot_date, game_id)
WHERE h.at_home = 1 AND a.at_home = 0
