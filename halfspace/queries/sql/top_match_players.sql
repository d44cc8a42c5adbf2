SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY xt_total DESC, player_id)::INT AS place,
    player_id, team_name, player_name, position, minutes_played, round(xt_total::DECIMAL(18, 4), 3)::DOUBLE AS xt,
    progressive_passes, key_passes, shots_total, round(xg_total, 2) + 0 AS xg, goals_total, recoveries, tackles_won
FROM {{gold_player_match}}
WHERE minutes_played > 45
QUALIFY place <= 10
