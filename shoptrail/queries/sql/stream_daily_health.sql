SELECT
    event_date AS monitor_date,
    count(*) AS raw_event_count,
    max(ts) AS max_timestamp,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS raw_revenue_sum,
    count(*) FILTER (is_monitored_bot) AS bot_event_count,
    100 * bot_event_count / raw_event_count AS bot_percentage
FROM labelled_events
WHERE ts IS NOT NULL
GROUP BY event_date
