SELECT event_category, count() AS actions FROM raw_events GROUP BY ALL ORDER BY actions DESC, event_category
