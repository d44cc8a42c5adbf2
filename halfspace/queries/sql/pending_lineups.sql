SELECT match_id, season_id, round
FROM {{current_calendar}} ANTI JOIN raw_lineups USING (match_id)
WHERE status = 'Ended'
