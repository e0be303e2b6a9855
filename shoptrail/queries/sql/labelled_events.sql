-- The raw events with every label that other statements need.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(event_data) THEN event_data END AS payload FROM received_events
), parts AS (
    SELECT
        *,
        json_extract_string(payload, '$.utm_source') AS payload_source,
        json_extract_string(payload, '$.revenue') AS revenue_text,
        regexp_extract(page_url, '[?&](utm_source|gclid|irclickid|sfdr_ptcid)=([^&#]+)', ['n', 'v']) AS in_url,
        regexp_extract(referrer, '[?&](utm_source|gclid|irclickid|sfdr_ptcid)=([^&#]+)', ['n', 'v']) AS in_ref
    FROM parsed
), candidates AS (
    SELECT
        *,
        nullif(payload_source, '') AS step_1,
        nullif(CASE in_url.n WHEN 'utm_source' THEN in_url.v ELSE in_url.n END, '') AS step_2,
        nullif(CASE in_ref.n WHEN 'utm_source' THEN in_ref.v ELSE in_ref.n END, '') AS step_3,
        nullif(
            nullif(regexp_extract(referrer, '://([^/?#]*)', 1), ''), regexp_extract(page_url, '://([^/?#]*)', 1)
        ) AS step_4
    FROM parts
)
SELECT
    *,
    coalesce(client_id, clientid) AS unified_client,
    ts::DATE AS event_date,
    coalesce(
        payload_source,
        nullif(regexp_extract(
            page_url || '?' || coalesce(referrer, ''), '[?&](?:utm_source|gclid|irclickid|sfdr_ptcid)=([^&]+)', 1
        ), ''),
        nullif(regexp_extract(referrer, '://([^/]*)', 1), ''),
        'direct'
    ) AS channel,
    coalesce(step_1, step_2, step_3, step_4, 'direct') AS clean_channel,
    CASE
        WHEN regexp_matches(user_agent, 'mobile|android|iphone', 'i') THEN 'mobile'
        WHEN regexp_matches(user_agent, 'ipad|tablet', 'i') THEN 'tablet'
        ELSE 'desktop'
    END AS device,
    event_name IS NOT DISTINCT FROM 'checkout_completed' AS is_purchase,
    if(is_purchase, TRY_CAST(revenue_text AS DECIMAL(18, 4)), 0) AS revenue,
    json_extract_string(payload, '$.transaction_id') AS transaction_id,
    event_data IS NOT NULL AND payload IS NULL AS is_invalid,
    coalesce(regexp_matches(user_agent, 'bot|crawler|spider|ahrefs', 'i'), false) AS is_bot,
    coalesce(regexp_matches(user_agent, 'bot|crawler|ahrefs', 'i'), false) AS is_monitored_bot,
    loaded_at > event_date + INTERVAL 30 HOUR AS is_late,
    unified_client IS NOT NULL AND abs(epoch_us(ts) - epoch_us(loaded_at)) <= 86400000000 AS is_timely
FROM candidates
