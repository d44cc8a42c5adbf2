SELECT * FROM {{parse_event_responses}} SEMI JOIN {{due_outcomes}} USING (response_id)
