WITH listed AS (
    FROM {{silver_lineups}}
), attempts AS (
    FROM {{silver_shots}}
), marks AS (
    SELECT match_id, 'known' AS mark FROM (FROM raw_calendar UNION ALL BY NAME FROM raw_shots)
    UNION ALL SELECT match_id, 'lineup row' FROM raw_lineups
    UNION ALL SELECT match_id, 'player' FROM listed
    UNION ALL SELECT match_id, 'side' FROM listed GROUP BY match_id, team_side
    UNION ALL SELECT match_id, 'idle' FROM listed ANTI JOIN raw_events USING (match_id, player_id)
        WHERE minutes_played > 0
    UNION ALL SELECT match_id, 'action' FROM raw_events
    UNION ALL SELECT match_id, 'orphan action' FROM raw_events ANTI JOIN listed USING (match_id, player_id)
    UNION ALL SELECT match_id, 'shot' FROM attempts
    UNION ALL SELECT match_id, 'orphan shot' FROM attempts ANTI JOIN listed USING (match_id, player_id)
)
SELECT match_id, season_id, status,
    count() FILTER (mark = 'lineup row') AS lineup_rows, count() FILTER (mark = 'player') AS players,
    count() FILTER (mark = 'side') AS sides, count() FILTER (mark = 'idle') AS players_without_actions,
    count() FILTER (mark = 'action') AS actions, count() FILTER (mark = 'orphan action') AS orphan_actions,
    count() FILTER (mark = 'shot') AS shots, count() FILTER (mark = 'orphan shot') AS orphan_shots
FROM marks LEFT JOIN {{current_calendar}} USING (match_id)
WHERE match_id IS NOT NULL
GROUP BY ALL
