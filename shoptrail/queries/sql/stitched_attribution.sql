WITH persons AS (
    SELECT unified_client, person_id FROM identity_stitching UNION ALL SELECT '', ''
), touches AS (
    SELECT person_id, unified_client AS touched, ts, channel FROM traced_events JOIN persons USING (unified_client)
)
SELECT
    transaction_id, revenue, person_id,
    first(channel ORDER BY ts, channel) AS person_first_channel,
    first(channel ORDER BY ts, channel) FILTER (touched = unified_client) AS client_first_channel,
    min(ts) AS person_first_touch
FROM unique_orders JOIN persons USING (unified_client) JOIN touches USING (person_id)
WHERE ts BETWEEN order_ts - INTERVAL 168 HOUR AND order_ts
GROUP BY transaction_id, revenue, person_id
