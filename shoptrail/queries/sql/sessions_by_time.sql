WITH ends AS (
    SELECT
        unified_client, session_id,
        first(clean_channel ORDER BY ts, pkey, clean_channel, device) AS first_channel,
        last(clean_channel ORDER BY ts, pkey, clean_channel, device) AS last_channel,
        first(device ORDER BY ts, pkey, clean_channel, device) AS device
    FROM visit_events
    GROUP BY unified_client, session_id
)
SELECT sessions.* EXCLUDE (first_channel, last_channel, device), ends.first_channel, ends.last_channel, ends.device
FROM sessions_rebuild AS sessions JOIN ends USING (unified_client, session_id)
