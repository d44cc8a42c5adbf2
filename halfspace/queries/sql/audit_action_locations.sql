SELECT season_id,
    CASE
        WHEN x0 + y0 IS NULL THEN 'no_origin'
        WHEN player_coordinates_x NOT BETWEEN 0 AND 100 OR player_coordinates_y NOT BETWEEN 0 AND 100
            OR pass_end_coordinates_x NOT BETWEEN 0 AND 100 OR pass_end_coordinates_y NOT BETWEEN 0 AND 100
            THEN 'off_pitch'
        WHEN x1 + y1 IS NULL AND (event_category = 'passes' OR type = 'ball-carry') THEN 'no_destination'
        ELSE 'ok'
    END AS finding,
    count() AS actions, count(DISTINCT match_id) AS matches, sum(gain)::DOUBLE AS xt_delta
FROM {{valued_events}} LEFT JOIN {{current_calendar}} USING (match_id)
GROUP BY ALL
