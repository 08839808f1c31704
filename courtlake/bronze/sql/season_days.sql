-- Raw rows per date of the paired whole-season responses.
WITH days AS (
    SELECT league_id, season, endpoint, row_date AS game_date, response_id, count(*) AS record_count
    FROM $response_rows SEMI JOIN $paired_season_responses USING (response_id)
    WHERE row_date IS NOT NULL
    GROUP BY league_id, season, endpoint, row_date, response_id
)
SELECT *, count(*) OVER (PARTITION BY league_id, season, game_date) = 2 AS matched FROM days
