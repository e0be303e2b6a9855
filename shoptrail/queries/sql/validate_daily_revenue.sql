SELECT * FROM validate_event_data WHERE check_type = 'Anomaly Check'
