WITH shots AS (
    SELECT DISTINCT *, goal_type IS NOT DISTINCT FROM 'own' AS own, ifnull(xg, 0)::VARCHAR::DECIMAL(36, 18) AS chance
    FROM raw_shots
    WHERE id IS NOT NULL AND is_home IS NOT NULL
)
SELECT match_id,
    count() FILTER (if(own, NOT is_home, is_home AND shot_type = 'goal')) AS home_goals,
    count() FILTER (if(own, is_home, NOT is_home AND shot_type = 'goal')) AS away_goals,
    count() FILTER (is_home AND NOT own) AS home_shots, count() FILTER (NOT is_home AND NOT own) AS away_shots,
    sum(if(is_home AND NOT own, chance, 0))::VARCHAR::DOUBLE AS home_xg,
    sum(if(is_home OR own, 0, chance))::VARCHAR::DOUBLE AS away_xg
FROM shots
GROUP BY ALL
