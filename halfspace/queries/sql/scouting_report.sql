SELECT season_id, player_id, player_name, team_name, position, total_minutes,
    row_number() OVER (
        PARTITION BY season_id, team_name ORDER BY total_minutes DESC, player_id, position
    )::INT AS line_no,
    pct_xt, pct_prog_passes, pct_key_passes, pct_dribbles, pct_pass_acc, pct_decision_making,
    pct_recoveries, pct_tackles_won, pct_xg, pct_sav_quality
FROM {{gold_scouting_percentiles}}
WHERE team_name IS NOT NULL
