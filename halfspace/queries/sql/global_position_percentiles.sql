SELECT season_id, player_id, position, cohort_size, COLUMNS('^pct_')
FROM {{cohort_percentiles}}
WHERE scope = 'anywhere'
