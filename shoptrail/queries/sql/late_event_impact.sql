SELECT
    event_date,
    count(*) AS events,
    count(*) FILTER (is_late) AS late_events,
    count(DISTINCT unified_client) FILTER (is_late) AS late_clients,
    count(*) FILTER (is_late AND is_purchase) AS late_purchases,
    coalesce(sum(revenue) FILTER (is_late), 0)::DECIMAL(28, 4) AS late_revenue,
    max(loaded_at) AS last_arrival
FROM labelled_events
WHERE ts IS NOT NULL
GROUP BY event_date
