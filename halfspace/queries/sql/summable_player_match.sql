-- The player-match rows with decimal measures, each under its season name behind the prefix "m_".
SELECT season_id, round, match_id, team_name, team_side, player_id, player_name, position, is_starter, minutes_played,
    COLUMNS('^xt_(total|passes|carries)$')::DECIMAL(28, 4) AS "m_\0",
    xt_turnover_risk::DECIMAL(28, 4) AS m_xt_turnover_risk_total,
    COLUMNS('^progressive_(.*)') AS "m_prog_\1_total",
    COLUMNS('^(passes|crosses)_.*') AS "m_\0",
    key_passes AS m_key_passes_total, assists_total AS m_assists_total, COLUMNS('^dribbles_.*') AS "m_\0",
    COLUMNS('^(recoveries|interceptions|tackles|tackles_won|clearances|blocks|shots|goals)(_total)?$') AS "m_\1_total",
    COLUMNS('^(xg|xgot|sav)_total$')::DECIMAL(28, 4) AS "m_\0"
FROM {{gold_player_match}}
