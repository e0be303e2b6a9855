WITH signups AS (
    SELECT unified_client, min(ts) AS signed_up FROM traced_events WHERE event_name = 'email_filled_on_popup' GROUP BY ALL
), followed AS (
    SELECT signed_up, count(order_ts) AS bought, sum(revenue) AS paid, min(order_ts) AS first_order
    FROM signups
    LEFT JOIN unique_orders AS orders
        ON signups.unified_client = orders.unified_client
        AND order_ts BETWEEN signed_up AND signed_up + INTERVAL 168 HOUR
    GROUP BY signups.unified_client, signed_up
)
SELECT
    signed_up::DATE AS signup_date,
    count(*) AS signups,
    count(first_order) AS buyers,
    sum(bought)::BIGINT AS orders,
    coalesce(sum(paid), 0)::DECIMAL(28, 4) AS revenue,
    avg((epoch_us(first_order) - epoch_us(signed_up)) / 3.6e9) AS mean_hours
FROM followed
GROUP BY signup_date
