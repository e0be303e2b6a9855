SELECT * FROM validate_event_data WHERE check_type IN ('Format Check', 'Freshness Check')
