-- The sessions of each selection of events.
SELECT
    scope, unified_client, session_id,
    min(ts) AS session_start,
    max(ts) AS session_end,
    count(*) FILTER (event_name = 'page_viewed') AS page_views,
    count(*) FILTER (event_name = 'product_added_to_cart') AS add_to_carts,
    count(*) FILTER (event_name = 'checkout_started') AS checkouts_started,
    count(*) FILTER (is_purchase) AS purchases,
    sum(revenue)::DECIMAL(28, 4) AS session_revenue,
    min(channel) AS first_channel,
    max(channel) AS last_channel,
    min(device) AS device
FROM scoped_events
GROUP BY ALL
