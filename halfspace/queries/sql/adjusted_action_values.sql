SELECT match_id, player_id, event_category, event_action_type, outcome, keypass, is_assist, is_long_ball,
    COLUMNS('_coordinates_'), change::DOUBLE AS xt_signed_delta, adjusted::DOUBLE AS xt_adjusted
FROM {{valued_events}}
