-- The raw rows of readable responses, each with the date and game id that it reads as.
WITH raw AS (
    SELECT * EXCLUDE (payload, doc, entries),
           unnest(entries) AS raw_row, generate_subscripts(entries, 1) - 1 AS row_no
    FROM $opened_responses WHERE readable
), cells AS (
    SELECT *,
           raw_row ->> (len(headers) - list_position(list_reverse(headers), 'GAME_DATE'))
               AS written,
           raw_row -> (len(headers) - list_position(list_reverse(headers), 'GAME_ID')) AS id_cell
    FROM raw
)
SELECT *,
       try_strptime(written, ['%Y-%m-%d', '%b %d, %Y', '%m/%d/%Y'])::DATE AS row_date,
       if(json_type(id_cell) IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, id_cell ->> '$') AS game_id
FROM cells
