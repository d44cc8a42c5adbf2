SELECT season_id, team_name,
    row_number() OVER (PARTITION BY season_id, team_name ORDER BY round, match_id, team_side)::INT AS match_no,
    round, match_id, team_side, opponent_name, match_result,
    printf('%d - %d', goals_for, goals_against) AS score, printf('%d (%d)', shots_for, goals_for) AS shots_goals,
    round(COLUMNS('^xg_.*'), 2) + 0 AS "\0",
    round(COLUMNS('^xt_(total|conceded)')::DECIMAL(18, 4), 2)::DOUBLE AS "\0",
    round(xt_turnover_risk::DECIMAL(18, 4), 2)::DOUBLE AS xt_turnover_risk,
    possession_proxy_pct
FROM {{gold_team_match}}
WHERE team_name IS NOT NULL
