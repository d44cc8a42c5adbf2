SELECT * FROM {{parse_shot_responses}} SEMI JOIN {{due_outcomes}} USING (response_id)
