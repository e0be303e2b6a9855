WITH objects AS (
    SELECT event_name, payload, loaded_at, count(*) OVER (PARTITION BY event_name) AS all_objects
    FROM labelled_events
    WHERE json_type(payload) = 'OBJECT'
)
SELECT
    event_name,
    entry.key AS payload_key,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    count(*) AS events,
    count(*) / min(all_objects) AS share,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded
FROM objects, json_each(payload) AS entry
GROUP BY ALL
