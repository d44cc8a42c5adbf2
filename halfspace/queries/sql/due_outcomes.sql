-- The outcomes of the requests that the updated lineups call for and that are not finished yet.
WITH lineups AS (
    FROM {{ingest_lineups}}
), due AS (
    SELECT 'events' AS kind, match_id, player_id FROM lineups WHERE minutes_played > 0
    UNION SELECT 'shots', match_id, NULL FROM lineups
    EXCEPT SELECT kind, match_id, player_id FROM {{finished_requests}}
)
SELECT outcome.*
FROM {{request_outcomes}} outcome
JOIN due ON due.kind = outcome.kind AND due.match_id = outcome.match_id
    AND due.player_id IS NOT DISTINCT FROM outcome.player_id
