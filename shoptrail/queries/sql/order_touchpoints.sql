SELECT transaction_id, channel, count(*) AS touches, min(ts) AS first_touch, max(ts) AS last_touch
FROM order_touches
GROUP BY ALL
