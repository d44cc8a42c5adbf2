SELECT season_id, player_id, player_name, team_name, position, total_minutes,
    unnest([1, 2, 3, 4, 5, 6]) AS slice_no,
    unnest(['pct_xt', 'pct_passes_vol', 'pct_pass_acc', 'pct_shots', 'pct_xg', 'pct_sav_quality']) AS metric,
    unnest(repeat(['distribution'], 3) || repeat(['attack'], 3)) AS area,
    floor(unnest([pct_xt, pct_passes_vol, pct_pass_acc, pct_shots, pct_xg, ifnull(pct_sav_quality, 0)]))::INT
        AS slice_value
FROM {{gold_scouting_percentiles}}
