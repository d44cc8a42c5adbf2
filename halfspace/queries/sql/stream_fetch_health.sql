SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, kind, count() AS responses,
    count() FILTER (state = 'loaded') AS loaded, count() FILTER (state = 'empty') AS empty,
    count() FILTER (state = 'retry') AS retry, count() FILTER (state = 'invalid') AS invalid,
    count() FILTER (status_code IN (403, 429)) AS throttled, count() - count(status_code) AS connection_errors
FROM (SELECT DISTINCT * FROM api_responses) JOIN {{classify_responses}} USING (response_id, kind)
GROUP BY ALL
