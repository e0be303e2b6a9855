WITH steps AS (
    SELECT page AS from_page, lead(page) OVER (PARTITION BY unified_client, session_id ORDER BY ts, page) AS to_page
    FROM (SELECT DISTINCT unified_client, session_id, ts, page FROM visit_events WHERE page IS NOT NULL)
)
SELECT from_page, to_page, count(*) AS moves, moves / sum(moves) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
