-- The raw events with their times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(loaded_at)) AS loaded_at)
FROM raw_events
