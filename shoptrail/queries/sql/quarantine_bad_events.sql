SELECT
    pkey, unified_client, ts, event_name, event_data,
    concat_ws(
        ',',
        if(pkey IS NULL, 'null_key', NULL),
        if(ts IS NULL, 'null_timestamp', NULL),
        if(event_name IS NULL, 'null_event_name', NULL),
        if(unified_client IS NULL, 'null_client', NULL),
        if(bad_time, 'timestamp_range', NULL),
        if(is_invalid, 'invalid_json', NULL),
        if(bad_name, 'unknown_event_name', NULL),
        if(bad_revenue, 'invalid_revenue', NULL)
    ) AS reasons
FROM checked_events
WHERE rule_set = 'default' AND reasons <> ''
