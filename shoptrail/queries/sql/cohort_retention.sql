WITH dated AS (
    SELECT *, min(event_date) OVER (PARTITION BY unified_client) AS cohort_date FROM traced_events
), cohorts AS (
    SELECT cohort_date, count(DISTINCT unified_client) AS cohort_size FROM dated GROUP BY cohort_date
)
SELECT
    cohort_date,
    (event_date - cohort_date)::INTEGER AS day_offset,
    cohort_size,
    count(DISTINCT unified_client) AS active_clients,
    count(DISTINCT unified_client) FILTER (is_purchase) AS buyers,
    active_clients / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, day_offset, cohort_size
