SELECT match_id, player_id, count() AS shots_total, count() FILTER (shot_type = 'goal') AS goals_total,
    round(ifnull(sum(COLUMNS('^(xg|xgot|sav)$')), 0), 4)::DOUBLE AS "\1_total"
FROM {{decimal_shots}}
GROUP BY match_id, player_id
