WITH steps AS (
    SELECT file_path AS newer,
           lag(file_path) OVER (PARTITION BY league_id, game_date ORDER BY file_path) AS older
    FROM $opened_snapshots WHERE readable AND endpoint = 'leaguegamelog_player'
    QUALIFY older IS NOT NULL
), lines AS (
    SELECT file_path, game_id, player_id, stats.points AS points,
           to_json(struct_insert(stats, team_id := team_id, game_date := game_date,
                                 minutes := minutes + 0)) AS figures,
           stats.plus_minus AS plus_minus
    FROM $judged_rows WHERE reason IS NULL AND endpoint = 'leaguegamelog_player'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY file_path, game_id, player_id)
), earlier AS (
    SELECT lines.* REPLACE (newer AS file_path) FROM lines JOIN steps ON file_path = older
), later AS (
    SELECT lines.* FROM lines JOIN steps ON file_path = newer
), compared AS (
    SELECT file_path, game_id, player_id,
           CASE WHEN o.figures IS NULL THEN 'added' WHEN n.figures IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           if(change = 'changed', list_sort([name FOR name IN json_keys(n.figures)
               IF if(name = 'plus_minus', o.plus_minus IS DISTINCT FROM n.plus_minus,
                     (o.figures ->> name) IS DISTINCT FROM (n.figures ->> name))]), [])
               AS changed_columns,
           o.points AS old_points, n.points AS new_points
    FROM earlier o FULL JOIN later n USING (file_path, game_id, player_id)
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
