SELECT DISTINCT ON (match_id, player_id) *
FROM {{lineups_with_teams}}
ORDER BY match_id, player_id,
    round DESC, minutes_played DESC, team_side DESC, position DESC, player_name DESC, is_starter DESC
