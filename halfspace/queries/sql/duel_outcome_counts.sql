SELECT event_category, event_action_type, outcome, count() AS actions
FROM raw_events
WHERE event_action_type = 'tackle' OR event_action_type = 'dribble'
GROUP BY ALL
