-- A health row per day, measured against the stored and against the rebuilt attribution.
WITH calendar AS (
    SELECT unnest(['stored', 'rebuilt']) AS against, DATE '2025-02-23' + range::INTEGER AS monitor_date FROM range(14)
), attributed AS (
    SELECT 'stored' AS against, purchase_date AS monitor_date, sum(revenue) AS revenue, count(*) AS purchases
    FROM stored_attribution
    GROUP BY purchase_date
    UNION ALL
    SELECT 'rebuilt', purchase_date, sum(revenue), count(*) FROM attribution_rebuild GROUP BY purchase_date
)
SELECT
    against,
    monitor_date,
    coalesce(revenue, 0)::DECIMAL(28, 4) AS daily_revenue,
    coalesce(purchases, 0) AS purchase_count,
    coalesce(raw_event_count, 0) AS raw_event_count,
    max_timestamp,
    (epoch_us(monitor_date + INTERVAL 30 HOUR) - epoch_us(max_timestamp)) / 3.6e9 AS data_age_hours,
    coalesce(raw_revenue_sum, 0) AS raw_revenue_sum,
    abs(daily_revenue - coalesce(raw_revenue_sum, 0))::DECIMAL(28, 4) AS reconciliation_diff,
    coalesce(bot_event_count, 0) AS bot_event_count,
    bot_percentage
FROM calendar LEFT JOIN stream_daily_health USING (monitor_date) LEFT JOIN attributed USING (against, monitor_date)
