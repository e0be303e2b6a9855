WITH checked AS (
    SELECT
        event_date,
        revenue,
        unified_client IS NOT NULL AS known,
        row_number() OVER (PARTITION BY known, event_date, transaction_id, revenue) = 1 AS is_first,
        transaction_id IS NOT NULL AND event_date > min(event_date) OVER (PARTITION BY known, transaction_id) AS resent
    FROM labelled_events
    WHERE is_purchase AND ts IS NOT NULL
)
SELECT
    event_date AS purchase_date,
    count(*) AS purchases,
    count(*) - count(revenue) AS unpriced,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS raw_revenue,
    coalesce(sum(revenue) FILTER (NOT known), 0)::DECIMAL(28, 4) AS anonymous_revenue,
    coalesce(sum(revenue) FILTER (known AND is_first), 0)::DECIMAL(28, 4) AS attributed_revenue,
    coalesce(sum(revenue) FILTER (known AND NOT is_first), 0)::DECIMAL(28, 4) AS repeated_revenue,
    coalesce(sum(revenue) FILTER (known AND is_first AND resent), 0)::DECIMAL(28, 4) AS resent_revenue
FROM checked
GROUP BY event_date
