WITH snapshots AS (
    SELECT *, endpoint = 'leaguegamelog_player' AS is_player,
           file_path = max(file_path) OVER (
               PARTITION BY league_id, game_date, endpoint) AS is_latest,
           ['SEASON_ID', 'TEAM_ID', 'TEAM_ABBREVIATION', 'TEAM_NAME', 'GAME_ID', 'GAME_DATE',
            'MATCHUP', 'WL', 'MIN', 'FGM', 'FGA', 'FG_PCT', 'FG3M', 'FG3A', 'FG3_PCT', 'FTM', 'FTA',
            'FT_PCT', 'OREB', 'DREB', 'REB', 'AST', 'STL', 'BLK', 'TOV', 'PF', 'PTS', 'PLUS_MINUS']
           || if(is_player, ['PLAYER_ID', 'PLAYER_NAME'], []) AS expected
    FROM $opened_snapshots
), named AS (
    SELECT *, unnest(list_distinct(expected || headers)) AS header FROM snapshots WHERE readable
), counted AS (
    SELECT *, len([name FOR name IN headers IF name = header])::INT AS occurrences FROM named
)
SELECT file_path, header, league_id, game_date, endpoint,
       CASE WHEN NOT list_contains(expected, header) THEN 'unexpected'
            WHEN occurrences = 0 THEN 'missing' WHEN occurrences > 1 THEN 'repeated' END AS drift,
       occurrences,
       occurrences = 0 AND NOT ends_with(header, '_PCT')
           AND NOT list_contains(if(is_player, ['SEASON_ID', 'MATCHUP', 'WL'], ['MIN']), header)
           AS rejects_all,
       is_latest
FROM counted WHERE drift IS NOT NULL
