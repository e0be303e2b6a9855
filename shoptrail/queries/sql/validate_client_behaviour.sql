SELECT * FROM validate_event_data WHERE check_type IN ('Outlier Check', 'Session Check')
