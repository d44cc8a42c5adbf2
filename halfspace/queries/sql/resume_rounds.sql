SELECT season_id,
    CASE WHEN count(round) = 0 THEN 1 ELSE min(round) FILTER (status IS DISTINCT FROM 'Ended') END AS resume_round,
    count(round) FILTER (status IS DISTINCT FROM 'Ended') AS pending_rows
FROM (SELECT season_id FROM raw_calendar UNION SELECT season_id FROM api_responses)
LEFT JOIN raw_calendar USING (season_id)
GROUP BY season_id
