WITH days AS (
    SELECT league_id, game_date, sum(record_count)::BIGINT AS raw_rows,
           (SELECT count(*) FROM rejected_record r
            WHERE r.league_id = m.league_id AND r.game_date = m.game_date) AS rejected
    FROM $latest_manifest_lines m GROUP BY league_id, game_date HAVING raw_rows > 0
)
SELECT *, rejected / raw_rows AS reject_rate,
       sum(rejected) OVER recent / sum(raw_rows) OVER recent AS prior_rate,
       coalesce(rejected >= 5 AND rejected * sum(raw_rows) OVER recent
                                  > 3 * raw_rows * sum(rejected) OVER recent, false) AS is_spike
FROM days
WINDOW recent AS (
    PARTITION BY league_id ORDER BY game_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
