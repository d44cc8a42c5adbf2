WITH actions AS (
    SELECT *, event_category = 'passes' AS is_pass, progression_x_m >= 9.14 AS is_progressive FROM {{valued_events}}
)
SELECT match_id, player_id,
    round(sum(gain), 4)::DOUBLE AS xt_total,
    round(sum(if(is_pass, gain, 0)), 4)::DOUBLE AS xt_passes,
    round(sum(if(type = 'ball-carry', gain, 0)), 4)::DOUBLE AS xt_carries,
    round(sum(risk), 4)::DOUBLE AS xt_turnover_risk,
    count() FILTER (is_pass) AS passes_total, count() FILTER (is_pass AND won) AS passes_completed,
    count() FILTER (type = 'cross') AS crosses_total, count() FILTER (type = 'cross' AND won) AS crosses_completed,
    count() FILTER (keypass) AS key_passes, count() FILTER (is_assist) AS assists_total,
    count() FILTER (is_progressive AND is_pass) AS progressive_passes,
    count() FILTER (is_progressive AND type = 'ball-carry') AS progressive_carries,
    count() FILTER (type = 'dribble') AS dribbles_total,
    count() FILTER (type = 'dribble' AND won) AS dribbles_completed,
    count() FILTER (type = 'ball-recovery') AS recoveries, count() FILTER (type = 'interception') AS interceptions,
    count() FILTER (type = 'tackle') AS tackles_total, count() FILTER (type = 'tackle' AND won) AS tackles_won,
    count() FILTER (type = 'clearance') AS clearances, count() FILTER (type = 'block') AS blocks
FROM actions
GROUP BY ALL
