SELECT match_id, max(round) AS round
FROM raw_lineups ANTI JOIN (FROM {{ledger_from_files}} WHERE kind = 'shots') USING (match_id)
GROUP BY ALL
