WITH lines AS (
    SELECT
        event_date, revenue,
        [
            TRY_CAST(item ->> 'quantity' AS DECIMAL(9, 0)) * TRY_CAST(item ->> 'price' AS DECIMAL(28, 4))
            FOR item IN json_extract(payload, '$.items[*]')
        ] AS amounts
    FROM labelled_events
    WHERE is_purchase AND ts IS NOT NULL
)
SELECT
    event_date AS purchase_date,
    count(*) AS purchases,
    count(basket) AS itemized,
    count(*) FILTER (abs(coalesce(revenue, 0) - basket) > 0.01) AS mismatched,
    coalesce(sum(revenue) FILTER (basket IS NOT NULL), 0)::DECIMAL(28, 4) AS stated_revenue,
    coalesce(sum(basket), 0)::DECIMAL(28, 4) AS basket_revenue,
    coalesce(sum(basket) FILTER (coalesce(revenue, 0) <= 0), 0)::DECIMAL(28, 4) AS unreported_revenue
FROM (SELECT *, if(list_count(amounts) = len(amounts), list_sum(amounts), NULL) AS basket FROM lines)
GROUP BY event_date
