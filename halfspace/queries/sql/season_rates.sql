-- All three grains of season totals with their ratios and rates.
WITH totals AS (
    SELECT *, nullif(total_minutes, 0) AS played FROM {{season_grains}}
)
SELECT * EXCLUDE (played),
    round(100 * passes_completed / nullif(passes_total, 0), 1) AS pass_accuracy_pct,
    round(100 * crosses_completed / nullif(crosses_total, 0), 1) AS cross_accuracy_pct,
    round(100 * dribbles_completed / nullif(dribbles_total, 0), 1) AS dribble_success_pct,
    round(100 * tackles_won_total / nullif(tackles_total, 0), 1) AS tackle_success_pct,
    round(sav_total / nullif(shots_total, 0), 4) + 0 AS sav_per_shot,
    round(goals_total - xg_total, 2) + 0 AS finishing_skill_total,
    round(xt_total / nullif(xt_turnover_risk_total, 0), 2) + 0 AS risk_reward_ratio,
    round(COLUMNS('^(xt|xt_passes|xt_carries|xt_turnover_risk)(_total)?$') / played * 90, 4) AS "\1_p90",
    round(COLUMNS('^(prog_.*|passes|key_passes|assists|dribbles)_total$') / played * 90, 2) AS "\1_p90",
    round(COLUMNS('^(recoveries|interceptions|tackles_won|clearances|shots)_total$') / played * 90, 2) AS "\1_p90",
    round(xg_total / played * 90, 4) AS xg_p90,
    round(goals_total / played * 90, 2) AS goals_p90,
    round(COLUMNS('^(xgot|sav)_total$') / played * 90, 4) + 0 AS "\1_p90"
FROM totals
