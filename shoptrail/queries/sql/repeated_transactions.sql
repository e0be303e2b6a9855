SELECT
    transaction_id,
    count(*) AS purchases,
    count(DISTINCT unified_client) AS clients,
    count(DISTINCT revenue) AS amounts,
    count(DISTINCT event_date) AS days,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    min(revenue) AS min_revenue,
    max(revenue) AS max_revenue,
    sum(revenue)::DECIMAL(28, 4) AS total_revenue
FROM labelled_events
WHERE is_purchase AND transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING purchases > 1
