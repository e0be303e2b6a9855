-- The validator's findings under each rule set.
WITH counted AS (
    SELECT
        rule_set,
        count(*) AS n,
        n - count(pkey) AS keyless,
        n - count(DISTINCT pkey) AS surplus,
        1 - count(ts) / n AS timeless,
        1 - count(event_name) / n AS nameless,
        (n - count(unified_client)) / n AS anonymous,
        (n - count(referrer)) / n AS unreferred,
        count(*) FILTER (bad_time) AS bad_times,
        count(*) FILTER (is_invalid) AS bad_payloads,
        count(*) FILTER (bad_revenue) AS bad_revenues,
        count(*) FILTER (bad_agent) AS bad_agents,
        string_agg(DISTINCT event_name, ', ' ORDER BY event_name) FILTER (bad_name) AS bad_names,
        max(ts) AS latest,
        epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
        (SELECT coalesce(sum(copies), 0) FROM deduplicate_events WHERE copies > 1) AS repeated
    FROM checked_events
    GROUP BY rule_set
), days AS (
    SELECT
        rule_set, event_date,
        sum(revenue) AS amount,
        amount / nullif(lag(amount) OVER (PARTITION BY rule_set ORDER BY event_date), 0) < min(min_ratio) AS fell
    FROM checked_events
    WHERE is_purchase
    GROUP BY rule_set, event_date
), over_days AS (
    SELECT
        rule_set,
        count(*) FILTER (amount <= 0) AS empty_days,
        string_agg(event_date::VARCHAR, ', ' ORDER BY event_date) FILTER (fell) AS falls
    FROM days
    GROUP BY rule_set
), clients AS (
    SELECT
        rule_set,
        count(*) > min(event_limit) AS busy,
        count(*) FILTER (unified_client IS NOT NULL AND ts > previous + gap) AS pauses,
        count(DISTINCT user_agent) > 1 AS varying,
        bool_or(is_purchase)
            AND (unified_client IS NULL OR count(*) FILTER (event_name = 'product_added_to_cart') = 0) AS orphan
    FROM (SELECT *, lag(ts) OVER (PARTITION BY rule_set, unified_client ORDER BY ts) AS previous FROM checked_events)
    GROUP BY rule_set, unified_client
), over_clients AS (
    SELECT rule_set, count_if(busy) AS busy, sum(pauses) AS pauses, count_if(varying) AS varying,
        count_if(orphan) AS orphans
    FROM clients
    GROUP BY rule_set
)
SELECT rule_set, check_type, issue_description, details
FROM rule_sets
JOIN counted USING (rule_set)
JOIN over_clients USING (rule_set)
LEFT JOIN over_days USING (rule_set),
LATERAL (VALUES
    (true, 'PK Check', 'Null Pkey', keyless::VARCHAR),
    (surplus > 0, 'PK Check', 'Duplicate Pkey', surplus::VARCHAR),
    (timeless > 0, 'Null Check', 'High nulls in timestamp', printf('%.4f%%', 100 * timeless)),
    (nameless > 0, 'Null Check', 'High nulls in event_name', printf('%.4f%%', 100 * nameless)),
    (anonymous > anonymous_limit, 'Null Check', 'High nulls in unified client IDs',
        printf('%.4f%% (> %.4f%%)', 100 * anonymous, 100 * anonymous_limit)),
    (unreferred > 0.5, 'Null Check', 'High nulls in referrer', printf('%.4f%%', 100 * unreferred)),
    (true, 'Duplicate Check', 'Duplicate rows (non-PK)', repeated::VARCHAR),
    (true, 'Format Check', 'Invalid/future timestamps', bad_times::VARCHAR),
    (span > 14 * 86400000000, 'Format Check', 'Span >14 days',
        (span // 86400000000) || strftime(make_timestamp(span), ' days %H:%M:%S')),
    (true, 'Format Check', 'Invalid JSON in event_data', bad_payloads::VARCHAR),
    (true, 'Constraint Check', 'Invalid event_names', bad_names),
    (true, 'Constraint Check', format('Invalid revenues (<= {})', min_revenue), bad_revenues::VARCHAR),
    (bad_agents / n > 0.05, 'Bot Check', 'High bot traffic',
        printf('%.4f%% (%d events)', 100 * bad_agents / n, bad_agents)),
    (empty_days > 0, 'Anomaly Check', 'Zero/low revenue days', empty_days::VARCHAR),
    (falls IS NOT NULL, 'Anomaly Check', 'Revenue drops on dates', falls),
    (latest < as_of - INTERVAL 1 DAY, 'Freshness Check', 'Stale data', strftime(latest, '%Y-%m-%d %H:%M:%S')),
    (true, 'Outlier Check', format('Excessive events/client (> {})', event_limit), busy::VARCHAR),
    (true, 'Session Check', 'Out-of-order timestamps', '0'),
    (true, 'Session Check', format('Large gaps (> {})', gap::VARCHAR), pauses::VARCHAR),
    (true, 'Session Check', 'Inconsistent user_agents', varying::VARCHAR),
    (true, 'Session Check', 'Orphan checkouts', orphans::VARCHAR)
) AS finding (reported, check_type, issue_description, details)
WHERE reported
