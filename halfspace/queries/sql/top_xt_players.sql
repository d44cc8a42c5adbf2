SELECT season_id, row_number() OVER (PARTITION BY season_id ORDER BY xt_p90 DESC, player_id)::INT AS place,
    player_id, player_name, position, total_minutes, xt_p90, COLUMNS('^xt_.+_p90$')
FROM {{xt_profiles}}
QUALIFY place <= 5
