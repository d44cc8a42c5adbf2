SELECT event_category, event_action_type, count() AS actions, avg(value) AS xt_mean, stddev_samp(value) AS xt_std,
    min(value) AS xt_min, quantile_cont(value, 0.25) AS xt_q25, quantile_cont(value, 0.5) AS xt_median,
    quantile_cont(value, 0.75) AS xt_q75, max(value) AS xt_max
FROM (SELECT *, adjusted::DOUBLE AS value FROM {{valued_events}})
WHERE event_action_type IS NOT NULL
GROUP BY ALL
