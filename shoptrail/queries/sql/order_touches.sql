-- Each order with every event of its client in the week up to it.
SELECT orders.*, touch.ts, touch.channel
FROM unique_orders AS orders JOIN traced_events AS touch USING (unified_client)
WHERE touch.ts BETWEEN order_ts - INTERVAL 168 HOUR AND order_ts
