SELECT response_id, kind,
    CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN items > 0 THEN 'loaded'
        WHEN doc IS NOT NULL OR status_code = 404 THEN 'empty'
        ELSE 'retry'
    END AS state,
    coalesce(items, 0)::INT AS item_count
FROM {{readable_responses}}
LEFT JOIN (SELECT response_id, count(*) AS items FROM {{response_items}} GROUP BY ALL) USING (response_id)
