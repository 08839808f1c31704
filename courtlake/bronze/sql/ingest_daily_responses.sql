SELECT response_id, league_id, season, endpoint, game_date, complete AS landed,
       if(complete, sha256(payload), NULL) AS sha256,
       if(complete, strlen(payload), NULL) AS byte_count,
       if(complete, record_count, NULL) AS record_count
FROM $opened_responses
WHERE game_date IS NOT NULL
