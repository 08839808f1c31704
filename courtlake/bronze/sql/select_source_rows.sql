SELECT response_id, row_no::INT AS row_no, league_id, row_date AS game_date, game_id,
       r.game_date IS NULL AS whole_season, raw_row::VARCHAR AS raw_row
FROM $response_rows r
WHERE season = '2025-26' AND endpoint = 'leaguegamelog_player'
  AND row_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
