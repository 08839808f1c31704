WITH gaps AS (
    SELECT league_id, season,
           list(game_date ORDER BY game_date)
               FILTER (missing_endpoint LIKE '%player') AS no_players,
           list(game_date ORDER BY game_date) FILTER (missing_endpoint LIKE '%team') AS no_teams
    FROM $season_date_mismatches GROUP BY league_id, season
), paired AS (
    SELECT league_id, season, count(row_no) FILTER (row_date IS NULL) AS undated
    FROM $paired_season_responses LEFT JOIN $response_rows USING (league_id, season, response_id)
    GROUP BY league_id, season
)
SELECT league_id, season,
       CASE WHEN undated IS NULL THEN 'incomplete'
            WHEN coalesce(no_players, no_teams) IS NULL THEN 'accepted'
            ELSE 'date_mismatch' END AS status,
       coalesce(no_players, []) AS missing_player_dates,
       coalesce(no_teams, []) AS missing_team_dates, coalesce(undated, 0) AS undated_rows
FROM (SELECT DISTINCT league_id, season FROM source_response WHERE game_date IS NULL)
LEFT JOIN gaps USING (league_id, season)
LEFT JOIN paired USING (league_id, season)
