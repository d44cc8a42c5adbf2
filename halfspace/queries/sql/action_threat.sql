SELECT match_id, player_id, event_category, event_action_type, outcome, COLUMNS('^xt_zona_'),
    o::DOUBLE AS xt_origen, d::DOUBLE AS xt_destino, gain::DOUBLE AS xt_delta, risk::DOUBLE AS xt_turnover_risk
FROM {{valued_events}}
