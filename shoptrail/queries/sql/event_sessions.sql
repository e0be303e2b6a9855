WITH flagged AS (
    SELECT
        unified_client, pkey, ts,
        lag(ts) OVER (PARTITION BY unified_client ORDER BY ts, pkey) AS prev_ts,
        if(ts <= prev_ts + INTERVAL 30 MINUTE, 0, 1) AS new_session_flag
    FROM labelled_events
    WHERE ts IS NOT NULL
)
SELECT *, sum(new_session_flag) OVER (PARTITION BY unified_client ORDER BY ts)::BIGINT AS session_id FROM flagged
