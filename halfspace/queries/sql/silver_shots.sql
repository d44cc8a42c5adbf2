SELECT id AS shot_id, match_id, time_minute AS minute, player_id, player_name, player_position, is_home,
    shot_type, situation, body_part,
    round((100 - player_coordinates_x) * 1.05, 3) + 0 AS x_m, round(player_coordinates_y * 0.68, 3) + 0 AS y_m,
    ifnull(xg, 0) AS xg, ifnull(xgot, 0) AS xgot
FROM raw_shots
WHERE id IS NOT NULL AND goal_type IS DISTINCT FROM 'own'
