SELECT kind, match_id, player_id, state, false AS is_new FROM {{finished_requests}}
UNION ALL
SELECT kind, match_id, player_id, state, true FROM {{due_outcomes}}
