SELECT * FROM validate_event_data WHERE check_type IN ('PK Check', 'Duplicate Check')
