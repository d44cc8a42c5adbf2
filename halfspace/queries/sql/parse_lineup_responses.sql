SELECT response_id, item_no, match_id, list_name AS team_side, (item ->> '$.player.id')::BIGINT AS player_id,
    item ->> '$.player.name' AS player_name,
    coalesce(item ->> '$.position', 'N/A') AS player_position,
    NOT coalesce((item ->> '$.substitute')::BOOLEAN, false) AS is_starter,
    coalesce((item ->> '$.statistics.minutesPlayed')::INT, 0) AS minutes_played
FROM {{response_items}}
WHERE kind = 'lineups' AND (item ->> '$.player.id') IS NOT NULL
