SELECT
    user_agent,
    is_monitored_bot AS seen_by_monitor,
    count(*) AS events,
    count(*) / (SELECT count(*) FROM raw_events) AS event_share,
    count(DISTINCT unified_client) AS clients,
    count(*) FILTER (is_purchase) AS purchases,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
FROM labelled_events
WHERE is_bot
GROUP BY user_agent, is_monitored_bot
