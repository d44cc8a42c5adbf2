SELECT table_name, season_id, count() AS row_count, sum(passes_total)::BIGINT AS passes_total,
    sum(xt_total::DECIMAL(18, 4))::DOUBLE AS xt_total
FROM (
    SELECT 'player_match' AS table_name, season_id, passes_total, xt_total FROM {{gold_player_match}}
    UNION ALL SELECT 'team_match', season_id, passes_total, xt_total FROM {{gold_team_match}}
    UNION ALL SELECT 'player_season', season_id, passes_total, xt_total FROM {{gold_player_season}}
    UNION ALL SELECT 'scouting', season_id, passes_total, xt_total FROM {{gold_scouting_percentiles}}
)
GROUP BY ALL
