WITH calendar_after AS (FROM {{ingest_calendar}}),
    lineups_after AS (FROM {{ingest_lineups}}),
    events_after AS (FROM raw_events UNION ALL BY NAME FROM {{ingest_events}}),
    shots_after AS (FROM raw_shots UNION ALL BY NAME FROM {{ingest_shots}})
SELECT season_id, player_id, player_name, team_name, position, total_minutes, xt_p90, xg_p90, COLUMNS('^pct_')
FROM (
    WITH raw_calendar AS (FROM calendar_after), raw_lineups AS (FROM lineups_after),
        raw_events AS (FROM events_after), raw_shots AS (FROM shots_after)
    FROM {{gold_scouting_percentiles}}
)
