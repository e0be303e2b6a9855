SELECT
    unified_client, loaded_at, ts,
    lag(ts) OVER (PARTITION BY unified_client ORDER BY loaded_at, ts) AS previous_ts,
    (epoch_us(previous_ts) - epoch_us(ts)) / 1e6 AS seconds_behind
FROM traced_events
QUALIFY ts < previous_ts
