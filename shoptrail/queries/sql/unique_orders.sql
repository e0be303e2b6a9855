SELECT transaction_id, unified_client, ts AS order_ts, event_date AS purchase_date, revenue
FROM traced_events
WHERE is_purchase AND transaction_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY ts, revenue DESC NULLS LAST, unified_client)
