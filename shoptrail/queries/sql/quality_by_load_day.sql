SELECT
    loaded_at::DATE AS load_date,
    count(*) AS events,
    count(*) - count(pkey) AS null_keys,
    count(*) - count(ts) AS null_timestamps,
    count(*) - count(event_name) AS null_event_names,
    count(*) - count(referrer) AS null_referrers,
    count(client_id) FILTER (clientid IS NULL) AS old_id_only,
    count(clientid) FILTER (client_id IS NULL) AS new_id_only,
    count(*) - count(unified_client) AS null_clients,
    count(*) FILTER (is_invalid) AS invalid_payloads,
    count(*) FILTER (bad_name) AS unknown_names,
    count(*) FILTER (bad_revenue) AS invalid_revenues,
    count(*) FILTER (bad_agent) AS bot_events
FROM checked_events
WHERE rule_set = 'default'
GROUP BY load_date
