WITH sides AS (
    FROM {{team_match_totals}}
), seen_from_across AS (
    SELECT match_id, CASE team_side WHEN 'home' THEN 'away' WHEN 'away' THEN 'home' END AS team_side,
        team_name AS opponent_name, COLUMNS('(.*)_for$') AS "\1_against", xt_total AS xt_conceded,
        passes_completed AS allowed
    FROM sides
)
SELECT season_id, round, match_id, team_name, team_side, opponent_name, goals_for, goals_against,
    if(goals_for > goals_against, 'W', if(goals_for < goals_against, 'L', 'D')) AS match_result,
    xg_for, xg_against, round(xg_for - xg_against, 4) + 0 AS xg_diff, COLUMNS('^xgot_'), COLUMNS('^shots_'),
    sav_total, COLUMNS('^xt_'), passes_total, passes_completed,
    round(passes_completed * 100 / nullif(passes_total, 0), 1) AS pass_accuracy_pct,
    round(passes_completed * 100 / nullif(passes_completed + allowed, 0), 1) AS possession_proxy_pct,
    COLUMNS('^prog_'), COLUMNS('^(crosses|key_passes|assists|dribbles)_'),
    COLUMNS('^(recoveries|interceptions|tackles|clearances|blocks)_')
FROM sides LEFT JOIN seen_from_across USING (match_id, team_side)
