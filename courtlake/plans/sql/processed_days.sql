-- Each league day's load outcome, and its verdict over the tables as the load leaves them.
WITH players AS $upsert_player_games, teams AS $upsert_team_games, games AS $upsert_games,
rejects AS $replace_quarantine, verdicts AS (
    WITH stg_player_game AS (FROM players), stg_team_game AS (FROM teams),
         stg_game AS (FROM games), rejected_record AS (FROM rejects)
    SELECT league_id, game_date, status AS verdict FROM $reconcile_dates
)
SELECT * EXCLUDE (verdict),
       if(status = 'success', coalesce(verdict, 'fail'), NULL) AS reconciliation_status
FROM $load_silver LEFT JOIN verdicts USING (league_id, game_date)
