WITH parsed AS (
    SELECT *, CASE WHEN event_name = 'checkout_completed' AND json_valid(event_data) THEN event_data END AS payload
    FROM stream_extract_ingest
), priced AS (
    SELECT *, TRY_CAST(payload ->> 'revenue' AS DECIMAL(18, 4)) AS revenue, payload ->> 'transaction_id' AS id
    FROM parsed
), days AS (
    SELECT DISTINCT file_date AS event_date FROM split_records
), reported AS (
    SELECT DISTINCT id, revenue, event_date
    FROM priced JOIN days USING (event_date)
    WHERE event_name = 'checkout_completed' AND coalesce(client_id, clientid) IS NOT NULL
), inserted AS (
    SELECT event_date, sum(revenue) AS attributed, count(*) AS purchases
    FROM (
        SELECT *
        FROM reported
        QUALIFY id IS NULL OR 1 = row_number() OVER (PARTITION BY id ORDER BY event_date, revenue DESC NULLS LAST)
    )
    GROUP BY event_date
)
SELECT
    event_date AS monitor_date,
    coalesce(attributed, 0)::DECIMAL(28, 4) AS daily_revenue,
    coalesce(purchases, 0) AS purchase_count,
    count(ts) AS raw_event_count,
    max(ts) AS max_timestamp,
    (epoch_us(event_date + INTERVAL 30 HOUR) - epoch_us(max_timestamp)) / 3.6e9 AS data_age_hours,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS raw_revenue_sum,
    abs(daily_revenue - raw_revenue_sum)::DECIMAL(28, 4) AS reconciliation_diff,
    count(*) FILTER (regexp_matches(user_agent, 'bot|crawler|ahrefs', 'i')) AS bot_event_count,
    100 * bot_event_count / nullif(raw_event_count, 0) AS bot_percentage
FROM days LEFT JOIN inserted USING (event_date) LEFT JOIN priced USING (event_date)
GROUP BY event_date, attributed, purchases
