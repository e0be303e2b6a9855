-- Payloads are compared as the sorted lists of their paths and values.
WITH contents AS (
    SELECT
        payload,
        string_agg(
            node.fullkey || '=' || CASE
                WHEN node.type IN ('OBJECT', 'ARRAY', 'NULL') THEN node.type
                WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN node.value::DOUBLE::VARCHAR
                ELSE node.value::VARCHAR
            END,
            ' ' ORDER BY node.fullkey
        ) AS content
    FROM (SELECT DISTINCT payload FROM labelled_events), json_tree(payload) AS node
    GROUP BY payload
)
SELECT
    pkey, client_id, page_url, referrer, ts, event_name, event_data, user_agent, clientid, loaded_at,
    count(*) OVER same AS copies
FROM labelled_events LEFT JOIN contents USING (payload)
WINDOW same AS (PARTITION BY client_id, clientid, ts, event_name, coalesce(content, event_data))
QUALIFY 1 = row_number() OVER (same ORDER BY loaded_at, pkey, event_data, page_url, referrer, user_agent)
