WITH sums AS (
    SELECT season_id, player_id,
        sum(if(event_category = 'passes', adjusted, 0))::DOUBLE AS xt_pass_total,
        sum(if(type = 'ball-carry', adjusted, 0))::DOUBLE AS xt_carry_total,
        sum(if(type = 'dribble', adjusted, 0))::DOUBLE AS xt_dribble_total,
        sum(if(event_category = 'defensive', adjusted, 0))::DOUBLE AS xt_defensive_total,
        sum(adjusted)::DOUBLE AS xt_total,
        count() FILTER (event_category = 'passes') AS passes_total,
        count() FILTER (type = 'ball-carry') AS carries_total,
        count() FILTER (type = 'dribble') AS dribbles_total,
        count() FILTER (event_category = 'defensive') AS defensive_total
    FROM {{valued_events}} JOIN {{current_calendar}} USING (match_id)
    GROUP BY ALL
)
SELECT player.*, ifnull(COLUMNS('.*_total$'), 0) AS "\0",
    ifnull(COLUMNS('(.*)_total$'), 0) * (90 / total_minutes) AS "\1_p90"
FROM {{player_identity}} player LEFT JOIN sums USING (season_id, player_id)
WHERE total_minutes >= 90 AND position != 'G'
