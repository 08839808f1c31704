WITH calendar AS (
    SELECT league_id,
           unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY))::DATE
               AS game_date
    FROM bronze_manifest GROUP BY league_id
), fetched AS (
    SELECT league_id, game_date, max(ingested_at) AS last_ingested_at,
           count(DISTINCT endpoint) AS endpoints
    FROM bronze_manifest GROUP BY ALL
)
SELECT league_id, game_date, strftime(game_date, '%m/%d/%Y') AS request_date,
       last_ingested_at, last_success_at,
       CASE WHEN endpoints IS NULL THEN 'not_fetched'
            WHEN endpoints < 2 THEN 'one_endpoint'
            WHEN last_success_at IS NULL THEN 'not_loaded'
            WHEN last_success_at < last_ingested_at THEN 'stale'
            ELSE 'current' END AS status
FROM calendar
LEFT JOIN fetched USING (league_id, game_date)
LEFT JOIN $last_successes USING (league_id, game_date)
