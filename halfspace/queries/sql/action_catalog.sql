SELECT event_category, event_action_type, kind.actions, category.actions AS category_actions, category_place,
    row_number() OVER (PARTITION BY event_category ORDER BY kind.actions DESC, event_action_type)::INT AS type_place
FROM (SELECT event_category, event_action_type, count() AS actions FROM raw_events GROUP BY ALL) kind
JOIN (
    SELECT *, row_number() OVER (ORDER BY actions DESC, event_category)::INT AS category_place FROM {{category_counts}}
) category USING (event_category)
