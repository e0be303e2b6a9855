SELECT
    purchase.transaction_id,
    purchase.revenue,
    min(touch.channel) AS first_click_channel,
    max(touch.channel) AS last_click_channel,
    purchase.event_date AS purchase_date
FROM labelled_events AS purchase JOIN labelled_events AS touch USING (unified_client)
WHERE purchase.is_purchase AND touch.ts BETWEEN purchase.ts - INTERVAL 168 HOUR AND purchase.ts
GROUP BY ALL
