SELECT * FROM validate_event_data WHERE check_type = 'Null Check'
