SELECT
    date_trunc('hour', loaded_at) AS hour_start,
    check_name,
    count(*) AS events,
    count(*) FILTER (offends) AS offending,
    offending / count(*) AS share
FROM labelled_events, LATERAL (VALUES
    ('null_timestamp', ts IS NULL, 0),
    ('null_event_name', event_name IS NULL, 0),
    ('null_client', unified_client IS NULL, 0.1),
    ('null_referrer', referrer IS NULL, 0.5),
    ('bot_traffic', is_bot, 0.05)
) AS checks (check_name, offends, allowed)
GROUP BY hour_start, check_name, allowed
HAVING offending > allowed * count(*)
