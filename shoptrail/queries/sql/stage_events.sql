SELECT unified_client, pkey, ts, event_name, event_data, user_agent, event_date, channel, device, revenue
FROM labelled_events
