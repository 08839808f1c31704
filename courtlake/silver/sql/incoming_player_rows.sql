SELECT * FROM $loadable_rows WHERE reason IS NULL AND endpoint = 'leaguegamelog_player'
