WITH incoming AS (
    SELECT team_id, team_abbreviation, team_name FROM $incoming_team_rows
    QUALIFY row_number() OVER (
        PARTITION BY team_id ORDER BY snapshot_date DESC, league_id DESC, row_no DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM dim_team ANTI JOIN incoming USING (team_id)
