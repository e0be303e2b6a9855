WITH nulled AS (
    SELECT nullif(COLUMNS(*), '') AS "\0" FROM landed_events
), typed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(
                ts_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
            )
            THEN make_timestamp(epoch_us(TRY_CAST(regexp_replace(ts_text, '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)))
        END AS ts
    FROM nulled
)
SELECT pkey, client_id, page_url, referrer, ts, event_name, event_data, user_agent, clientid, ts::DATE AS event_date
FROM typed
WHERE pkey IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY pkey ORDER BY ts, client_id, page_url, referrer, event_name, event_data, user_agent, clientid
)
