WITH visits AS (
    SELECT
        unified_client,
        min(session_start) AS first_seen,
        max(session_end) AS last_seen,
        min(first_channel) FILTER (session_id = 1) AS acquisition_channel,
        count(*) AS sessions,
        sum(page_views)::BIGINT AS page_views,
        sum(add_to_carts)::BIGINT AS add_to_carts
    FROM sessions_by_time
    GROUP BY unified_client
), buyers AS (
    SELECT unified_client, count(*) AS bought, coalesce(sum(revenue), 0) AS paid, max(order_ts) AS last_order_ts,
        rank() OVER (ORDER BY paid DESC) AS revenue_rank
    FROM unique_orders
    GROUP BY unified_client
)
SELECT visits.*, coalesce(bought, 0) AS orders, coalesce(paid, 0)::DECIMAL(28, 4) AS revenue, last_order_ts, revenue_rank
FROM visits LEFT JOIN buyers USING (unified_client)
