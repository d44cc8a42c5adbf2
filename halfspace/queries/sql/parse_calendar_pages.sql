SELECT response_id, item_no, (item ->> '$.id')::BIGINT AS match_id,
    item ->> '$.homeTeam.name' AS home_team, item ->> '$.awayTeam.name' AS away_team, round,
    item ->> '$.status.description' AS status, (item ->> '$.startTimestamp')::BIGINT AS start_timestamp, season_id
FROM {{response_items}}
WHERE kind = 'calendar'
