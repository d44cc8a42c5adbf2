SELECT 'calendar' AS table_name, (SELECT count(*) FROM raw_calendar) AS rows_before,
    count(*) AS rows_after, count(DISTINCT match_id) AS matches_after
FROM {{ingest_calendar}}
UNION ALL
SELECT 'lineups', (SELECT count(*) FROM raw_lineups), count(*), count(DISTINCT match_id) FROM {{ingest_lineups}}
UNION ALL
SELECT 'events', (SELECT count(*) FROM raw_events), count(*), count(DISTINCT match_id)
FROM (FROM raw_events UNION ALL BY NAME FROM {{ingest_events}})
UNION ALL
SELECT 'shots', (SELECT count(*) FROM raw_shots), count(*), count(DISTINCT match_id)
FROM (FROM raw_shots UNION ALL BY NAME FROM {{ingest_shots}})
UNION ALL
SELECT 'ledger', (SELECT count(*) FROM {{ledger_from_files}}), count(*), count(DISTINCT match_id)
FROM {{ingest_ledger}}
