WITH figures AS (
    SELECT league_id, player_id, player_name, count(*) AS games, sum(points) / count(points) AS ppg,
           36 * sum(points) FILTER (minutes > 0)
              / sum(minutes) FILTER (minutes > 0 AND points IS NOT NULL) AS points_per_36,
           36 * sum(reb) FILTER (minutes > 0)
              / sum(minutes) FILTER (minutes > 0 AND reb IS NOT NULL) AS reb_per_36,
           36 * sum(ast) FILTER (minutes > 0)
              / sum(minutes) FILTER (minutes > 0 AND ast IS NOT NULL) AS ast_per_36,
           sum(fgm + 0 * fga) / nullif(sum(fga + 0 * fgm), 0) AS fg_pct,
           sum(fg3m + 0 * fg3a) / nullif(sum(fg3a + 0 * fg3m), 0) AS fg3_pct,
           sum(ftm + 0 * fta) / nullif(sum(fta + 0 * ftm), 0) AS ft_pct
    FROM stg_player_game LEFT JOIN dim_player USING (player_id)
    GROUP BY league_id, player_id, player_name HAVING games >= 20
)
SELECT *, if(ppg IS NULL, NULL,
             cume_dist() OVER (PARTITION BY league_id, ppg IS NULL ORDER BY ppg)) AS ppg_percentile
FROM figures
