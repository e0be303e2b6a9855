-- The events of known clients with their session number and, for page views, their page.
SELECT *, if(event_name = 'page_viewed', regexp_extract(page_url, '^[^?#]*'), NULL) AS page
FROM scoped_events
WHERE scope = 'all' AND unified_client IS NOT NULL
