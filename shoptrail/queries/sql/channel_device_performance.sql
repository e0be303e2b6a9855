SELECT
    first_channel,
    device,
    count(*) AS sessions,
    count(DISTINCT unified_client) AS clients,
    count(*) FILTER (purchases > 0) AS converting_sessions,
    sum(purchases)::BIGINT AS purchases,
    coalesce(sum(session_revenue), 0)::DECIMAL(28, 4) AS revenue,
    converting_sessions / sessions AS conversion_rate
FROM sessions_rebuild
GROUP BY first_channel, device
