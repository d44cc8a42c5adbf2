SELECT match_id, player_id, COLUMNS('_coordinates_'), COLUMNS('_m$'), COLUMNS('^xt_zona_') FROM {{valued_events}}
