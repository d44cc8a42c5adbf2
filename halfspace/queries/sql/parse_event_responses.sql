SELECT response_id, item_no, match_id, player_id, list_name AS event_category,
    item ->> '$.eventActionType' AS event_action_type,
    (item ->> '$.outcome')::BOOLEAN AS outcome,
    (item ->> '$.keypass')::BOOLEAN AS keypass,
    (item ->> '$.isAssist')::BOOLEAN AS is_assist,
    (item ->> '$.isLongBall')::BOOLEAN AS is_long_ball,
    (item ->> '$.playerCoordinates.x')::DOUBLE AS player_coordinates_x,
    (item ->> '$.playerCoordinates.y')::DOUBLE AS player_coordinates_y,
    (item ->> '$.passEndCoordinates.x')::DOUBLE AS pass_end_coordinates_x,
    (item ->> '$.passEndCoordinates.y')::DOUBLE AS pass_end_coordinates_y
FROM {{response_items}}
WHERE kind = 'events'
