SELECT * EXCLUDE (max_timestamp, raw_revenue_sum, bot_event_count) FROM health_log ORDER BY monitor_date DESC LIMIT 30
