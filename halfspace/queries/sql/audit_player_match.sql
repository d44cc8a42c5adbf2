SELECT season_id, team_name, count() AS total_rows,
    count() - count(xt_total) AS null_xt, count() - count(xg_total) AS null_xg,
    count() FILTER (passes_total < passes_completed) AS impossible_passes,
    count() - count(minutes_played) AS null_minutes
FROM {{gold_player_match}}
GROUP BY ALL
