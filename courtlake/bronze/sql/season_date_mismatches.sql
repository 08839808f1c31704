SELECT league_id, season, game_date,
       if(endpoint = 'leaguegamelog_team', 'leaguegamelog_player', 'leaguegamelog_team')
           AS missing_endpoint,
       record_count AS raw_rows
FROM $season_days
WHERE NOT matched
