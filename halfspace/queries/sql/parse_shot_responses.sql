SELECT response_id, item_no, (item ->> '$.id')::BIGINT AS id, match_id, (item ->> '$.time')::INT AS time_minute,
    (item ->> '$.player.id')::BIGINT AS player_id,
    item ->> '$.player.name' AS player_name,
    item ->> '$.player.position' AS player_position,
    (item ->> '$.isHome')::BOOLEAN AS is_home,
    item ->> '$.shotType' AS shot_type, item ->> '$.goalType' AS goal_type,
    item ->> '$.situation' AS situation, item ->> '$.bodyPart' AS body_part,
    (item ->> '$.playerCoordinates.x')::DOUBLE AS player_coordinates_x,
    (item ->> '$.playerCoordinates.y')::DOUBLE AS player_coordinates_y,
    (item ->> '$.xg')::DOUBLE AS xg, (item ->> '$.xgot')::DOUBLE AS xgot
FROM {{response_items}}
WHERE kind = 'shots'
