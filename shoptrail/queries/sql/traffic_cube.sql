SELECT
    grouping(event_date, clean_channel, device)::INTEGER AS rollup_level,
    event_date,
    clean_channel AS channel,
    device,
    count(*) AS events,
    count(DISTINCT unified_client) AS clients,
    count(*) FILTER (is_purchase) AS purchases,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
FROM labelled_events
GROUP BY CUBE (event_date, clean_channel, device)
