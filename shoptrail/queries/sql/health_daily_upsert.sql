SELECT * REPLACE (make_timestamp(epoch_us(max_timestamp)) AS max_timestamp)
FROM health_log
WHERE monitor_date <> DATE '2025-03-08'
UNION ALL
SELECT * EXCLUDE (against) FROM measured_days WHERE against = 'stored' AND monitor_date = DATE '2025-03-08'
