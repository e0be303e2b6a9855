-- Each selection of events that some job builds sessions from, with their session numbers.
WITH selected AS (
    SELECT
        *,
        unnest([
            'all',
            if(event_date = DATE '2025-03-08', 'yesterday', NULL),
            if(NOT is_late, 'on time', NULL),
            if(is_timely, 'timely', NULL)
        ]) AS scope
    FROM labelled_events
    UNION ALL
    SELECT event.*, scope
    FROM labelled_events AS event
    JOIN reopened_clients AS client ON event.unified_client IS NOT DISTINCT FROM client.unified_client
    WHERE ts >= restart AND event_date <= DATE '2025-03-08'
), flagged AS (
    SELECT *, if(ts <= lag(ts) OVER (PARTITION BY scope, unified_client ORDER BY ts) + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM selected
    WHERE scope IS NOT NULL AND ts IS NOT NULL
)
SELECT *, sum(opens) OVER (PARTITION BY scope, unified_client ORDER BY ts)::BIGINT AS session_id FROM flagged
