SELECT DISTINCT ON (match_id) match_id, home_team, away_team, round, status, start_timestamp, season_id
FROM raw_calendar
WHERE match_id IS NOT NULL
ORDER BY match_id, round DESC, start_timestamp DESC, status DESC, home_team DESC, away_team DESC, season_id DESC
