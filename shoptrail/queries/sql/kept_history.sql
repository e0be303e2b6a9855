-- The session table after each history-keeping refresh. A session is stamped by the run after the last
-- active day of its client that would reopen it.
WITH active_days AS (
    SELECT DISTINCT scope, unified_client, event_date FROM scoped_events
)
SELECT stored.*
FROM (SELECT unnest(['last day', 'all days']) AS scope, * FROM earlier_sessions) AS stored
ANTI JOIN reopened_clients AS client
    ON stored.scope = client.scope
    AND stored.unified_client IS NOT DISTINCT FROM client.unified_client
    AND session_end >= reopen_from
UNION ALL
SELECT
    built.* REPLACE (session_id + last_kept_id AS session_id),
    1 + greatest(first_day, (
        SELECT max(event_date)
        FROM active_days AS active
        WHERE active.scope = built.scope
            AND active.unified_client IS NOT DISTINCT FROM built.unified_client
            AND event_date - INTERVAL 30 MINUTE <= built.session_end
    ))
FROM scoped_sessions AS built
JOIN reopened_clients AS client
    ON built.scope = client.scope AND built.unified_client IS NOT DISTINCT FROM client.unified_client
