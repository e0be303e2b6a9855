SELECT unified_client, ts AS started_at, min(loaded_at) AS first_loaded
FROM labelled_events AS checkout
WHERE is_timely AND event_name = 'checkout_started' AND NOT EXISTS (
    SELECT *
    FROM labelled_events AS purchase
    WHERE purchase.is_timely
        AND purchase.is_purchase
        AND purchase.unified_client = checkout.unified_client
        AND purchase.ts BETWEEN checkout.ts AND checkout.ts + INTERVAL 30 MINUTE
)
GROUP BY unified_client, ts
