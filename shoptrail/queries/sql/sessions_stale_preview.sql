SELECT *
FROM earlier_sessions
SEMI JOIN (SELECT unified_client FROM labelled_events WHERE event_date = DATE '2025-03-08') USING (unified_client)
