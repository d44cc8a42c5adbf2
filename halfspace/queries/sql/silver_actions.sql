SELECT match_id, player_id, event_category, event_action_type, outcome, keypass, is_assist, is_long_ball,
    COLUMNS('_coordinates_'), fixture.season_id, fixture.round, home_team, away_team,
    team_name, team_side, player_name, position, COLUMNS('_m$'), COLUMNS('^xt_zona_'),
    o::DOUBLE AS xt_origen, d::DOUBLE AS xt_destino, gain::DOUBLE AS xt_delta, risk::DOUBLE AS xt_turnover_risk
FROM {{valued_events}}
LEFT JOIN {{current_calendar}} fixture USING (match_id)
LEFT JOIN {{silver_lineups}} USING (match_id, player_id)
