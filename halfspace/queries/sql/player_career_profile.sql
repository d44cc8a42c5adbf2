SELECT player_id, count() AS actions, count(DISTINCT match_id) AS matches,
    sum(gain)::DOUBLE AS xt_total, sum(risk)::DOUBLE AS xt_turnover_risk,
    quantile_cont(x_origen_m, 0.5) AS median_x_m, quantile_cont(y_origen_m, 0.5) AS median_y_m,
    quantile_cont(distance_m, 0.5) FILTER (event_category = 'passes') AS median_pass_m,
    quantile_cont(distance_m, 0.9) FILTER (event_category = 'passes') AS long_pass_m
FROM {{valued_events}}
GROUP BY ALL
