SELECT match_id, player_id, max(minutes_played) AS minutes_played
FROM raw_lineups ANTI JOIN (FROM {{ledger_from_files}} WHERE kind = 'events') USING (match_id, player_id)
GROUP BY ALL
HAVING max(minutes_played) > 0
