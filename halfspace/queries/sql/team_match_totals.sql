SELECT season_id, match_id, team_name, team_side, max(round) AS round,
    sum(COLUMNS('^m_(xt_(total|passes|carries|turnover_risk))'))::DOUBLE AS "\1",
    sum(COLUMNS('^m_((passes|crosses|key_passes|assists)_.*)'))::BIGINT AS "\1",
    sum(COLUMNS('^m_((prog|dribbles|recoveries|interceptions|tackles|clearances|blocks)_.*)'))::BIGINT AS "\1",
    sum(COLUMNS('^m_(shots|goals)_total'))::BIGINT AS "\1_for",
    sum(COLUMNS('^m_(xg|xgot)_total'))::DOUBLE AS "\1_for",
    sum(m_sav_total)::DOUBLE AS sav_total
FROM {{summable_player_match}}
GROUP BY season_id, match_id, team_name, team_side
