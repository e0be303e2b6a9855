-- The events with a client and a time, under their clean channel.
SELECT * REPLACE (clean_channel AS channel)
FROM labelled_events
WHERE unified_client IS NOT NULL AND ts IS NOT NULL
