WITH calendar_after AS (FROM {{ingest_calendar}}),
    lineups_after AS (FROM {{ingest_lineups}}),
    events_after AS (FROM raw_events UNION ALL BY NAME FROM {{ingest_events}}),
    shots_after AS (FROM raw_shots UNION ALL BY NAME FROM {{ingest_shots}}),
    editions AS (
        SELECT season_id, player_id, position, is_new, total_minutes, pct_xt, pct_xg,
            list_value(*COLUMNS('^pct_')) AS percentiles, row(*COLUMNS(* EXCLUDE (is_new))) AS whole
        FROM (
            SELECT false AS is_new, * FROM {{gold_scouting_percentiles}}
            UNION ALL
            SELECT true, * FROM (
                WITH raw_calendar AS (FROM calendar_after), raw_lineups AS (FROM lineups_after),
                    raw_events AS (FROM events_after), raw_shots AS (FROM shots_after)
                FROM {{gold_scouting_percentiles}}
            )
        )
    )
SELECT season_id, player_id, position,
    CASE WHEN older.is_new IS NULL THEN 'entered' WHEN newer.is_new IS NULL THEN 'left' ELSE 'changed' END AS change_type,
    older.total_minutes AS total_minutes_before, newer.total_minutes AS total_minutes_after,
    older.pct_xt AS pct_xt_before, newer.pct_xt AS pct_xt_after,
    older.pct_xg AS pct_xg_before, newer.pct_xg AS pct_xg_after,
    if(change_type = 'changed', len(list_filter(
        range(1, 15), lambda n: older.percentiles[n] IS DISTINCT FROM newer.percentiles[n]
    ))::INT, NULL) AS percentiles_changed
FROM (FROM editions WHERE NOT is_new) older
FULL JOIN (FROM editions WHERE is_new) newer USING (season_id, player_id, position)
WHERE older.whole IS DISTINCT FROM newer.whole
