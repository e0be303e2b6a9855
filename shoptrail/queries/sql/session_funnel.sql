WITH viewed AS (
    SELECT *, min(ts) FILTER (event_name = 'page_viewed') OVER (PARTITION BY unified_client, session_id) AS step_a
    FROM visit_events
), carted AS (
    SELECT *, min(ts) FILTER (event_name = 'product_added_to_cart' AND ts >= step_a)
        OVER (PARTITION BY unified_client, session_id) AS step_b
    FROM viewed
), started AS (
    SELECT *, min(ts) FILTER (event_name = 'checkout_started' AND ts >= step_b)
        OVER (PARTITION BY unified_client, session_id) AS step_c
    FROM carted
), reached AS (
    SELECT unified_client, session_id, step_a, step_b, step_c, min(ts) FILTER (is_purchase AND ts >= step_c) AS step_d
    FROM started
    GROUP BY ALL
)
SELECT
    first_channel,
    device,
    count(*) AS sessions,
    count(step_a) AS viewed,
    count(step_b) AS carted,
    count(step_c) AS started,
    count(step_d) AS purchased,
    count(*) FILTER (purchases > 0 AND step_d IS NULL) AS off_funnel
FROM sessions_by_time JOIN reached USING (unified_client, session_id)
GROUP BY first_channel, device
