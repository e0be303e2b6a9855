WITH RECURSIVE links AS (
    SELECT client_id AS id, clientid AS other FROM raw_events UNION SELECT clientid, client_id FROM raw_events
), reachable (id, other) AS (
    SELECT id, id FROM links WHERE id <> ''
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON reachable.other = links.id WHERE links.other <> ''
)
SELECT id AS unified_client, min(other) AS person_id, count(*) AS person_size FROM reachable GROUP BY id
