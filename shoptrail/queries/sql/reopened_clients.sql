-- Per history-keeping refresh and active client: from when its sessions are reopened and built again.
WITH active AS (
    SELECT scope, unified_client, min(event_date) AS first_day, first_day - INTERVAL 30 MINUTE AS reopen_from
    FROM (SELECT *, unnest(['last day', 'all days']) AS scope FROM labelled_events)
    WHERE event_date BETWEEN if(scope = 'last day', DATE '2025-03-08', DATE '2025-02-23') AND DATE '2025-03-08'
    GROUP BY scope, unified_client
)
SELECT
    active.*,
    least(first_day::TIMESTAMP, min(session_start) FILTER (session_end >= reopen_from)) AS restart,
    coalesce(max(session_id) FILTER (session_end < reopen_from), 0) AS last_kept_id
FROM active LEFT JOIN earlier_sessions AS stored ON active.unified_client IS NOT DISTINCT FROM stored.unified_client
GROUP BY scope, active.unified_client, first_day, reopen_from
