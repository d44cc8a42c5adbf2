SELECT DISTINCT ON (match_id) * EXCLUDE (item_no)
FROM (
    FROM {{current_calendar}}
    UNION ALL BY NAME
    FROM {{parse_calendar_pages}} JOIN (SELECT response_id, fetched_at FROM api_responses) USING (response_id)
)
WHERE match_id IS NOT NULL
ORDER BY match_id, fetched_at DESC, response_id DESC, item_no DESC
