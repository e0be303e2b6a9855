WITH days AS (
    SELECT device, event_date AS purchase_date, count(*) AS purchases, sum(revenue)::DECIMAL(28, 4) AS revenue
    FROM labelled_events
    WHERE is_purchase AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lag(purchase_date) OVER series AS previous_date,
    lag(revenue) OVER series AS previous_revenue,
    revenue::DOUBLE / nullif(previous_revenue, 0)::DOUBLE AS ratio,
    coalesce(revenue <= 0, false) AS is_zero,
    coalesce(ratio < 0.5, false) AS is_drop
FROM days
WINDOW series AS (PARTITION BY device ORDER BY purchase_date)
