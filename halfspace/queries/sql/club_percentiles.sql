SELECT * EXCLUDE (pct_decision_making)
FROM (
    SELECT season_id, player_id, player_name, team_name, position, total_minutes, COLUMNS('^pct_')
    FROM {{cohort_percentiles}}
    WHERE scope = 'club'
)
