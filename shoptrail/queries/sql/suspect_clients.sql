SELECT
    unified_client,
    count(*) AS events,
    count(DISTINCT user_agent) AS agents,
    count(*) FILTER (ts > previous + INTERVAL 24 HOUR) AS large_gaps,
    count(*) FILTER (is_purchase) AS purchases,
    count(*) FILTER (event_name = 'product_added_to_cart') AS add_to_carts,
    count(*) > 100 AS is_excessive,
    purchases > 0 AND add_to_carts = 0 AS is_orphan
FROM (SELECT *, lag(ts) OVER (PARTITION BY unified_client ORDER BY ts) AS previous FROM labelled_events)
WHERE unified_client IS NOT NULL
GROUP BY unified_client
HAVING is_excessive OR is_orphan OR agents > 1 OR large_gaps > 0
