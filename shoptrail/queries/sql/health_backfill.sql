SELECT * REPLACE (make_timestamp(epoch_us(max_timestamp)) AS max_timestamp)
FROM health_log
WHERE monitor_date NOT BETWEEN DATE '2025-02-23' AND DATE '2025-03-08'
UNION ALL
SELECT * EXCLUDE (against) FROM measured_days WHERE against = 'rebuilt'
