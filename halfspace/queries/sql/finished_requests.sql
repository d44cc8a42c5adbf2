-- The requests that have stored rows or a stored file.
SELECT kind, match_id, player_id, max(state) AS state
FROM (
    SELECT kind, match_id, player_id, state FROM {{ledger_from_files}}
    UNION SELECT 'events', match_id, player_id, 'loaded' FROM raw_events
    UNION SELECT 'shots', match_id, NULL, 'loaded' FROM raw_shots
)
GROUP BY ALL
