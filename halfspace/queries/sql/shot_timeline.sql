SELECT DISTINCT match_id, minute, count() OVER (PARTITION BY match_id, minute) AS shots,
    count() FILTER (is_home AND shot_type = 'goal') OVER so_far AS home_goals,
    count() FILTER (NOT is_home AND shot_type = 'goal') OVER so_far AS away_goals,
    sum(if(is_home, xg, 0)) OVER so_far::VARCHAR::DOUBLE AS home_xg,
    sum(if(is_home, 0, xg)) OVER so_far::VARCHAR::DOUBLE AS away_xg
FROM {{decimal_shots}}
WHERE minute IS NOT NULL AND is_home IS NOT NULL
WINDOW so_far AS (PARTITION BY match_id ORDER BY minute)
