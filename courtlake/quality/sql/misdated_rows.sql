SELECT league_id, snapshot_date, endpoint, game_date, count(*) AS row_count
FROM $loadable_rows WHERE reason IS NULL AND game_date <> snapshot_date GROUP BY ALL
