SELECT * FROM {{parse_event_responses}} SEMI JOIN {{request_outcomes}} USING (response_id)
