WITH calendar_after AS (SELECT * EXCLUDE (row_source) FROM {{ingest_calendar}}),
    lineups_after AS (FROM {{ingest_lineups}}),
    events_after AS (FROM raw_events UNION ALL BY NAME FROM {{ingest_events}}),
    shots_after AS (FROM raw_shots UNION ALL BY NAME FROM {{ingest_shots}}),
    affected AS (
        SELECT match_id FROM (FROM calendar_after EXCEPT FROM {{current_calendar}})
        UNION SELECT match_id FROM lineups_after WHERE is_new
        UNION SELECT match_id FROM events_after WHERE response_id IS NOT NULL
        UNION SELECT match_id FROM shots_after WHERE response_id IS NOT NULL
    )
SELECT *, match_id IN (FROM affected) AS refreshed
FROM (
    WITH raw_calendar AS (FROM calendar_after), raw_lineups AS (FROM lineups_after),
        raw_events AS (FROM events_after), raw_shots AS (FROM shots_after)
    FROM {{gold_player_match}}
)
