-- The events of the extracts with their occurrence among equals: the keyed events without the key.
SELECT
    * EXCLUDE (file_path),
    row_number() OVER (
        PARTITION BY client_id, page_url, referrer, ts, event_name, event_data, user_agent, clientid
    ) AS occurrence
FROM stream_extract_ingest
