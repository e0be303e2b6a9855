WITH credited AS (
    SELECT lookback_days, transaction_id, revenue, first(channel ORDER BY ts, channel) AS channel
    FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS lookback_days FROM unique_orders)
    JOIN (SELECT unified_client, ts, channel FROM traced_events) USING (unified_client)
    WHERE ts BETWEEN order_ts - to_days(lookback_days) AND order_ts
    GROUP BY lookback_days, transaction_id, revenue
)
SELECT lookback_days, channel, count(*) AS orders, coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
FROM credited
GROUP BY ALL
