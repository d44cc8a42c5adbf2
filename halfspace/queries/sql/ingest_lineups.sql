SELECT match_id, round, team_side, player_id, player_name, player_position, is_starter, minutes_played,
    false AS is_new
FROM raw_lineups
UNION ALL
SELECT match_id, round, team_side, player_id, player_name, player_position, is_starter, minutes_played, true
FROM {{parse_lineup_responses}}
JOIN (SELECT DISTINCT response_id, fetched_at FROM api_responses) USING (response_id)
JOIN {{ingest_calendar}} USING (match_id)
WHERE status = 'Ended' AND match_id NOT IN (SELECT match_id FROM raw_lineups)
QUALIFY rank() OVER (PARTITION BY match_id ORDER BY fetched_at, response_id) = 1
