WITH scores AS (
    SELECT league_id, player_id, list(points ORDER BY game_date DESC, game_id DESC) AS newest_first
    FROM stg_player_game WHERE game_date < DATE '2026-01-16' AND points IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 20
), totals AS (
    SELECT *, list_sum(newest_first[1:10]) AS recent, list_sum(newest_first[11:20]) AS earlier,
           if(recent > earlier, 'up', 'down') AS direction
    FROM scores WHERE recent <> earlier
)
SELECT league_id, direction,
       row_number() OVER (PARTITION BY league_id, direction
                          ORDER BY abs(recent - earlier) DESC, player_id)::INT AS place,
       player_id, player_name, recent / 10 AS recent_ppg, earlier / 10 AS earlier_ppg,
       (recent - earlier) / 10 AS change
FROM totals LEFT JOIN dim_player USING (player_id) QUALIFY place <= 8
