-- Each response once, with its body as JSON where the status is 200 and the body is one object.
SELECT *,
    CASE WHEN status_code = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
    END AS doc,
    CASE kind
        WHEN 'calendar' THEN round IS NOT NULL
        WHEN 'events' THEN match_id IS NOT NULL AND player_id IS NOT NULL
        ELSE kind IN ('lineups', 'shots') AND match_id IS NOT NULL
    END AS is_valid
FROM (SELECT DISTINCT * FROM api_responses)
