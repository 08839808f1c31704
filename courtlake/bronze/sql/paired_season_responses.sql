-- The latest whole-season responses of the league seasons in which both are readable.
WITH latest AS (
    SELECT * FROM $opened_responses WHERE game_date IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, season, endpoint ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT league_id, season, response_id FROM latest WHERE readable
QUALIFY count(*) OVER (PARTITION BY league_id, season) = 2
