SELECT file_path, row_no, league_id, season, endpoint, game_date, len(headers)::INT AS header_count,
       if(json_type(raw_row) = 'ARRAY', json_array_length(raw_row), NULL)::INT AS cell_count,
       coalesce(raw_row::VARCHAR, 'null') AS raw_row
FROM $snapshot_rows
