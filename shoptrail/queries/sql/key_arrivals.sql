-- Every raw event with its place among the arrivals of its key, and whether it equals the first.
SELECT
    *,
    row_number() OVER arrivals AS place,
    (client_id, page_url, referrer, ts, event_name, event_data, user_agent, clientid) IS NOT DISTINCT FROM
        first((client_id, page_url, referrer, ts, event_name, event_data, user_agent, clientid)) OVER arrivals
        AS equals_first
FROM received_events
WINDOW arrivals AS (
    PARTITION BY pkey
    ORDER BY loaded_at, ts, client_id, page_url, referrer, event_name, event_data, user_agent, clientid
)
