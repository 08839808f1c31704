-- Every raw row, typed cell by cell, with the reason why it is invalid if it is.
WITH counts AS (
    SELECT ['PTS', 'FGM', 'FGA', 'FG3M', 'FG3A', 'FTM', 'FTA', 'OREB', 'DREB', 'REB', 'AST', 'STL',
            'BLK', 'TOV', 'PF'] AS names
), required AS (
    SELECT *, endpoint = 'leaguegamelog_player' AS is_player, (FROM counts) AS count_names,
           unnest(['GAME_ID', 'GAME_DATE', 'TEAM_ID', 'TEAM_NAME', 'TEAM_ABBREVIATION',
               'PLUS_MINUS']
               || (FROM counts)
               || if(endpoint = 'leaguegamelog_player',
                     ['PLAYER_ID', 'PLAYER_NAME', 'MIN'], ['SEASON_ID', 'MATCHUP', 'WL'])) AS header
    FROM $snapshot_rows
), cells AS (
    SELECT *, len(headers) - list_position(list_reverse(headers), header) AS place,
           json_type(raw_row, '$[' || place || ']') AS kind, raw_row ->> place AS written,
           kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           header IN ('GAME_ID', if(is_player, 'PLAYER_ID', 'TEAM_ID')) AS is_key
    FROM required
), typed AS (
    SELECT *,
           CASE WHEN kind = 'DOUBLE' THEN try_cast(trunc(written::DOUBLE) AS BIGINT)
                WHEN regexp_full_match(written, ' *[+-]?[0-9]+ *') THEN try_cast(written AS BIGINT)
           END AS whole,
           CASE WHEN header = 'MIN' AND regexp_full_match(written, '[0-9]+:[0-9]+') THEN round(
                    split_part(written, ':', 1)::DOUBLE
                        + split_part(written, ':', 2)::DOUBLE / 60, 2)
                WHEN is_number OR regexp_full_match(written, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN written::DOUBLE
           END AS amount,
           if(header = 'GAME_DATE',
              try_strptime(written, ['%Y-%m-%d', '%b %d, %Y', '%m/%d/%Y'])::DATE, NULL) AS dated,
           CASE WHEN kind IS NULL THEN false
                WHEN kind = 'NULL'
                THEN header NOT IN ('GAME_ID', 'GAME_DATE', 'TEAM_ID', 'PLAYER_ID',
                    if(is_player, 'PLAYER_NAME', 'TEAM_ABBREVIATION'))
                WHEN header IN ('PLAYER_ID', 'TEAM_ID') THEN whole IS NOT NULL
                WHEN list_contains(count_names, header) THEN try_cast(whole AS INT) IS NOT NULL
                WHEN header = 'PLUS_MINUS' THEN amount IS NOT NULL
                WHEN header = 'MIN' THEN amount IS NOT NULL OR written = ''
                WHEN header = 'GAME_DATE' THEN dated IS NOT NULL
                ELSE is_number OR kind = 'VARCHAR'
           END AS is_fine
    FROM cells
), gathered AS (
    SELECT file_path, row_no, league_id, season, endpoint, game_date AS snapshot_date,
           map(list(header), list(written)) AS texts, map(list(header), list(whole)) AS wholes,
           map(list(header), list(amount)) AS amounts, max(dated) AS row_date,
           CASE WHEN bool_or(is_key AND kind IS NULL) THEN 'malformed row'
                WHEN bool_or(is_key AND coalesce(written, '') = '')
                THEN if(is_player, 'missing PLAYER_ID or GAME_ID', 'missing GAME_ID or TEAM_ID')
                WHEN is_player AND max(whole) FILTER (header = 'PTS') BETWEEN -2147483648 AND -1
                THEN 'negative points: ' || max(whole) FILTER (header = 'PTS')
                WHEN NOT bool_and(is_fine) THEN 'malformed row'
           END AS reason
    FROM typed
    GROUP BY file_path, row_no, league_id, season, endpoint, game_date, is_player
)
SELECT file_path, row_no, league_id, season, endpoint, snapshot_date, reason,
       texts['GAME_ID'] AS game_id, row_date AS game_date,
       wholes['PLAYER_ID'] AS player_id, texts['PLAYER_NAME'] AS player_name,
       wholes['TEAM_ID'] AS team_id, texts['TEAM_ABBREVIATION'] AS team_abbreviation,
       texts['TEAM_NAME'] AS team_name, texts['SEASON_ID'] AS season_id, amounts['MIN'] AS minutes,
       coalesce(contains(texts['MATCHUP'], 'vs.'), false)::INT AS is_home,
       (texts['WL'] = 'W')::INT AS win,
       try(struct_pack(
           points := wholes['PTS']::INT, fgm := wholes['FGM']::INT, fga := wholes['FGA']::INT,
           fg3m := wholes['FG3M']::INT, fg3a := wholes['FG3A']::INT, ftm := wholes['FTM']::INT,
           fta := wholes['FTA']::INT, oreb := wholes['OREB']::INT, dreb := wholes['DREB']::INT,
           reb := wholes['REB']::INT, ast := wholes['AST']::INT, stl := wholes['STL']::INT,
           blk := wholes['BLK']::INT, tov := wholes['TOV']::INT, pf := wholes['PF']::INT,
           plus_minus := amounts['PLUS_MINUS'])) AS stats
FROM gathered
