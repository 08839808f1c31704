WITH calendar AS (
    SELECT league_id, DATE '2026-01-10' + unnest(range(8))::INT AS game_date
    FROM (SELECT DISTINCT league_id FROM main.bronze_snapshot)
), bronze_snapshot AS (
    FROM main.bronze_snapshot SEMI JOIN calendar USING (league_id, game_date)
)
SELECT * REPLACE (coalesce(status, 'missing') AS status)
FROM calendar LEFT JOIN $processed_days USING (league_id, game_date)
