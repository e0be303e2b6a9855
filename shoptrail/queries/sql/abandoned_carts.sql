SELECT
    unified_client, session_id, session_end, add_to_carts,
    checkouts_started > 0 AS reached_checkout,
    count(*) FILTER (event_name = 'email_filled_on_popup' AND ts <= session_end) > 0 AS has_email,
    min(ts) FILTER (is_purchase AND ts > session_end AND ts <= session_end + INTERVAL 168 HOUR) AS recovered_at
FROM sessions_rebuild JOIN traced_events USING (unified_client)
WHERE add_to_carts > 0 AND purchases = 0
GROUP BY unified_client, session_id, session_end, add_to_carts, checkouts_started
