SELECT season_id, team_name, team_side, sum(goals_total)::BIGINT AS goals, sum(shots_total)::BIGINT AS shots,
    sum(COLUMNS('^(passes_completed|progressive_passes|recoveries|interceptions|tackles_won)$'))::BIGINT AS "\0",
    round(sum(COLUMNS('^(xg|xgot)_total')::DECIMAL(28, 4)), 2)::DOUBLE AS "\1",
    round(sum(COLUMNS('^(xt|xt_passes|xt_carries)(_total)?$')::DECIMAL(28, 4)), 2)::DOUBLE AS "\1"
FROM {{gold_player_match}}
WHERE round = 3 AND regexp_matches(lower(team_name), 'athletic|rovers')
GROUP BY season_id, team_name, team_side
