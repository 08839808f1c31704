SELECT * FROM bronze_manifest
QUALIFY row_number() OVER (
    PARTITION BY league_id, game_date, endpoint ORDER BY ingested_at DESC, line_no DESC) = 1
