SELECT league_id, game_date, reason, count(*) AS rejected
FROM rejected_record WHERE game_date IS NOT NULL GROUP BY ALL
