WITH flagged AS (
    SELECT
        *,
        if(ts <= lag(ts) OVER (PARTITION BY gap_minutes, unified_client ORDER BY ts) + to_minutes(gap_minutes), 0, 1)
            AS opens
    FROM (SELECT unified_client, ts, is_purchase, unnest([5, 15, 30, 60, 1440]) AS gap_minutes FROM traced_events)
), sessions AS (
    SELECT gap_minutes, count(*) AS events, bool_or(is_purchase) AS buys, epoch_us(max(ts)) - epoch_us(min(ts)) AS span
    FROM (SELECT *, sum(opens) OVER (PARTITION BY gap_minutes, unified_client ORDER BY ts) AS number FROM flagged)
    GROUP BY gap_minutes, unified_client, number
)
SELECT
    gap_minutes,
    count(events) AS sessions,
    count(*) FILTER (events = 1) AS single_event_sessions,
    count(*) FILTER (buys) AS converting_sessions,
    avg(span / 1e6) AS mean_seconds
FROM (SELECT unnest([5, 15, 30, 60, 1440]) AS gap_minutes) LEFT JOIN sessions USING (gap_minutes)
GROUP BY gap_minutes
