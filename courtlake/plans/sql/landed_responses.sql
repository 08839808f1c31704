-- The daily responses that land, named so that they sort after all earlier snapshots.
SELECT printf('~%020d', row_number() OVER (ORDER BY fetched_at, response_id)) AS file_path,
       row_number() OVER (ORDER BY fetched_at, response_id) AS line_no,
       league_id, season, endpoint, game_date, TIMESTAMP '9999-01-01' AS written_at, payload,
       record_count
FROM $opened_responses WHERE complete AND game_date IS NOT NULL
