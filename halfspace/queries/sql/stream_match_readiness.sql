WITH lineups AS (
    SELECT match_id, fetched_at AS lineup_at, if(minutes_played > 0, player_id, NULL) AS player_id
    FROM {{parse_lineup_responses}}
    JOIN (SELECT DISTINCT response_id, fetched_at FROM api_responses) USING (response_id)
    QUALIFY rank() OVER (PARTITION BY match_id ORDER BY fetched_at, response_id) = 1
), settled AS (
    FROM {{request_outcomes}} WHERE state != 'retry'
)
SELECT match_id, count(DISTINCT player_id) AS expected_players,
    count(DISTINCT player_id) FILTER (events_at IS NOT NULL) AS settled_players,
    max(shots_at) IS NOT NULL AS shots_settled,
    if(shots_settled AND settled_players = expected_players, max(greatest(lineup_at, events_at, shots_at)), NULL)
        AS ready_at
FROM lineups
LEFT JOIN (SELECT match_id, player_id, fetched_at AS events_at FROM settled) USING (match_id, player_id)
LEFT JOIN (SELECT match_id, fetched_at AS shots_at FROM settled WHERE kind = 'shots') USING (match_id)
GROUP BY match_id
