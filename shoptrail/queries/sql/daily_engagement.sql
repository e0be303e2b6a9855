WITH traits AS (
    SELECT unified_client, session_id, count(*) AS events, bool_or(is_bot) AS is_bot FROM visit_events GROUP BY ALL
)
SELECT
    session_start::DATE AS session_date,
    is_bot,
    count(*) AS sessions,
    count(DISTINCT unified_client) AS clients,
    count(*) FILTER (session_id = 1) AS first_sessions,
    count(*) FILTER (events = 1) AS bounces,
    count(*) FILTER (purchases > 0) AS converting_sessions,
    avg(page_views) AS mean_page_views,
    avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS mean_seconds,
    coalesce(sum(session_revenue), 0)::DECIMAL(28, 4) AS revenue
FROM sessions_rebuild JOIN traits USING (unified_client, session_id)
GROUP BY session_date, is_bot
