SELECT season_id, player_id, player_name, team_name, position, total_minutes,
    row_number() OVER (squad ORDER BY player_name, position DESC, player_id)::INT AS line_by_name,
    row_number() OVER (squad ORDER BY total_minutes DESC, player_id, position)::INT AS line_by_minutes,
    COLUMNS('^(matches|sub)_'), passes_p90, pass_accuracy_pct, prog_passes_p90, key_passes_p90, recoveries_p90,
    xt_p90, xt_turnover_risk_p90, risk_reward_ratio, shots_p90, xg_p90, goals_total
FROM {{gold_player_season}}
WHERE team_name IS NOT NULL
WINDOW squad AS (PARTITION BY season_id, team_name)
