SELECT season_id, player_id, count() AS actions, count() FILTER (event_category = 'passes') AS passes_total,
    count() FILTER (event_category = 'passes' AND won) AS passes_completed,
    sum(gain)::DOUBLE AS xt_total, sum(risk)::DOUBLE AS xt_turnover_risk
FROM {{valued_events}} LEFT JOIN {{current_calendar}} USING (match_id)
GROUP BY ALL
