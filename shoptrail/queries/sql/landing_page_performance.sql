WITH landings AS (
    SELECT unified_client, session_id, first(page ORDER BY ts, page) FILTER (page IS NOT NULL) AS landing_page,
        count(DISTINCT page) AS pages
    FROM visit_events
    GROUP BY unified_client, session_id
)
SELECT
    landing_page,
    count(*) AS sessions,
    count(*) FILTER (pages = 1) AS single_page_sessions,
    count(*) FILTER (purchases > 0) AS converting_sessions,
    coalesce(sum(session_revenue), 0)::DECIMAL(28, 4) AS revenue
FROM sessions_rebuild JOIN landings USING (unified_client, session_id)
GROUP BY landing_page
