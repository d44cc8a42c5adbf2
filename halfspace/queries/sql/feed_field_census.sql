SELECT kind, field_path, value_type, count(DISTINCT (response_id, list_name, item_no)) AS elements,
    count(DISTINCT response_id) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{response_leaves}}
GROUP BY ALL
