WITH attributed AS (
    SELECT DATE '2025-03-08' AS day, coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue, count(*) AS purchases
    FROM attribution_daily_upsert
    WHERE purchase_date = DATE '2025-03-08'
)
SELECT
    log.* REPLACE (
        revenue AS daily_revenue,
        purchases AS purchase_count,
        abs(revenue - raw_revenue_sum)::DECIMAL(28, 4) AS reconciliation_diff
    ),
    (SELECT count(*) FROM validate_event_data) AS finding_rows,
    (SELECT count(*) FROM sessions_daily_refresh) AS session_rows,
    (SELECT count(*) FROM attribution_daily_upsert) AS attribution_rows,
    (SELECT count(*) FROM health_daily_upsert) AS health_rows,
    (SELECT coalesce(sum(session_revenue), 0)::DECIMAL(28, 4) FROM sessions_daily_refresh) AS total_session_revenue
FROM health_daily_upsert AS log JOIN attributed ON monitor_date = day
