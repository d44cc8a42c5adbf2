-- Each events or shots request with its settling response, or with a failed one if nothing settles it.
SELECT kind, match_id, if(kind = 'events', player_id, NULL) AS player_id, response_id, fetched_at, state
FROM api_responses JOIN {{classify_responses}} USING (response_id, kind)
WHERE kind IN ('events', 'shots') AND state != 'invalid'
QUALIFY row_number() OVER (
    PARTITION BY kind, match_id, if(kind = 'events', player_id, NULL) ORDER BY state = 'retry', fetched_at, response_id
) = 1
