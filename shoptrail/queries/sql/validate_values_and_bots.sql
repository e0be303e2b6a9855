SELECT * FROM validate_event_data WHERE check_type IN ('Constraint Check', 'Bot Check')
