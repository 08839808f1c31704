WITH best AS (
    SELECT league_id, player_id FROM stg_player_game GROUP BY league_id, player_id
    HAVING count(*) >= 55
    QUALIFY row_number() OVER (
        PARTITION BY league_id ORDER BY sum(points) / count(points) DESC NULLS LAST, player_id) <= 5
)
SELECT league_id, player_id, game_id, game_date, player_name, avg_points_prior_10 AS rolling_ppg
FROM $mart_player_form SEMI JOIN best USING (league_id, player_id) JOIN dim_player USING (player_id)
WHERE games_prior_10 = 10
