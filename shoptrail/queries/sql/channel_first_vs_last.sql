SELECT
    purchase_date,
    channel,
    count(*) AS touched_orders,
    count(*) FILTER (channel = first_click_channel) AS first_orders,
    coalesce(sum(revenue) FILTER (channel = first_click_channel), 0)::DECIMAL(28, 4) AS first_revenue,
    count(*) FILTER (channel = last_non_direct_channel) AS last_orders,
    coalesce(sum(revenue) FILTER (channel = last_non_direct_channel), 0)::DECIMAL(28, 4) AS last_revenue,
    count(*) FILTER (channel <> last_non_direct_channel) AS assisted_orders,
    coalesce(sum(revenue) FILTER (channel <> last_non_direct_channel), 0)::DECIMAL(28, 4) AS assisted_revenue
FROM order_touchpoints JOIN attribution_by_time USING (transaction_id)
GROUP BY purchase_date, channel
