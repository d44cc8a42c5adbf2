SELECT lineup.*, ifnull(COLUMNS(acted.* EXCLUDE (match_id, player_id)), 0),
    ifnull(COLUMNS(shot.* EXCLUDE (match_id, player_id)), 0)
FROM {{silver_lineups}} lineup
LEFT JOIN {{player_match_action_totals}} acted USING (match_id, player_id)
LEFT JOIN {{player_match_shot_totals}} shot USING (match_id, player_id)
