SELECT * EXCLUDE (matched)
FROM $season_days
QUALIFY bool_and(matched) OVER (PARTITION BY league_id, season)
