SELECT response_id, item_no, field_path, value_type,
    CASE WHEN value_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE WHEN value_type = 'number' THEN (node ->> '$')::DOUBLE END AS number_value,
    CASE WHEN value_type = 'list' THEN json_array_length(node)::INT END AS list_size,
    CASE WHEN value_type = 'list' THEN node::VARCHAR END AS list_json
FROM {{response_leaves}}
WHERE kind = 'shots' AND NOT regexp_matches(field_path, 'fieldTranslations|slug|userCount')
