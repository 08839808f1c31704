WITH lines AS (
    SELECT league_id, player_name, team_abbreviation AS team, count(*) AS games,
           round(10 * sum(points) / count(points)) / 10 AS ppg, sum(points)::BIGINT AS total_points
    FROM stg_player_game JOIN dim_team USING (team_id) JOIN dim_player USING (player_id)
    GROUP BY ALL
)
SELECT league_id,
       row_number() OVER (
           PARTITION BY league_id ORDER BY ppg DESC NULLS LAST, player_name, team)::INT AS place,
       * EXCLUDE (league_id)
FROM lines WHERE games >= 55 QUALIFY place <= 12
