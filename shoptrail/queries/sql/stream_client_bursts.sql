SELECT unified_client, window_start, count(*) AS events, bool_or(is_bot) AS declared_bot
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM labelled_events
    WHERE is_timely
)
GROUP BY unified_client, window_start
HAVING count(*) > 10
