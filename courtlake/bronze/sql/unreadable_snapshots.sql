SELECT file_path, league_id, game_date, endpoint,
       if(json_type(doc) = 'OBJECT', 'no headers and rows', 'not one complete JSON object') AS fault
FROM $opened_snapshots WHERE NOT readable
