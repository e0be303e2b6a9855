SELECT
    transaction_id, purchase_date, revenue,
    arg_min(channel, (ts, channel)) AS first_click_channel,
    arg_min(channel, (ts = order_ts, -epoch_us(ts), channel)) AS last_click_channel,
    arg_min(channel, (channel = 'direct', -epoch_us(ts), channel)) AS last_non_direct_channel,
    (epoch_us(order_ts) - epoch_us(min(ts))) / 3.6e9 AS hours_to_order
FROM order_touches
GROUP BY transaction_id, purchase_date, revenue, order_ts
