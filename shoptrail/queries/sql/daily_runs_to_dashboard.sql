-- Only the sizes of the tables and the revenue of each transaction are followed from run to run.
WITH runs AS (
    SELECT DATE '2025-03-07' + range::INTEGER AS run_date, run_date + INTERVAL 6 HOUR AS started FROM range(3)
), seen AS (
    SELECT * FROM runs JOIN labelled_events ON loaded_at <= started OR run_date = DATE '2025-03-09'
), of_the_day AS (
    SELECT *, ts <= lag(ts) OVER (PARTITION BY run_date, unified_client ORDER BY ts) + INTERVAL 30 MINUTE AS goes_on
    FROM seen
    WHERE event_date = run_date - 1
), session_counts AS (
    SELECT *, if(unified_client IS NULL, 0, lag(n, 1, 0) OVER (PARTITION BY unified_client ORDER BY run_date)) AS stale
    FROM (
        SELECT DATE '2000-01-01' AS run_date, unified_client, count(*) AS n FROM stored_sessions GROUP BY ALL
        UNION ALL
        SELECT run_date, unified_client, count(*) FILTER (goes_on IS NOT TRUE) FROM of_the_day GROUP BY ALL
    )
), bought AS (
    SELECT DISTINCT run_date, transaction_id, revenue FROM of_the_day WHERE is_purchase AND unified_client IS NOT NULL
), latest AS (
    SELECT runs.run_date, transaction_id, min(bought.run_date) - 1 AS purchase_date,
           first(revenue ORDER BY bought.run_date DESC, revenue DESC NULLS LAST) AS revenue
    FROM runs JOIN bought ON bought.run_date <= runs.run_date AND transaction_id IS NOT NULL
    GROUP BY ALL
), surviving AS (
    SELECT run_date, transaction_id, purchase_date, revenue
    FROM runs JOIN stored_attribution
        ON transaction_id IS NOT NULL OR purchase_date NOT BETWEEN DATE '2025-03-06' AND run_date - 1
), credited AS (
    SELECT run_date, coalesce(surviving.purchase_date, latest.purchase_date) AS purchase_date,
           if(latest.purchase_date IS NULL, surviving.revenue, latest.revenue) AS revenue
    FROM surviving FULL JOIN latest USING (run_date, transaction_id)
    UNION ALL
    SELECT runs.run_date, bought.run_date - 1, revenue
    FROM runs JOIN bought ON bought.run_date <= runs.run_date AND transaction_id IS NULL
), measured AS (
    SELECT run_date, run_date - 1 AS monitor_date, coalesce(revenue, 0)::DECIMAL(28, 4) AS daily_revenue,
           coalesce(purchases, 0) AS purchase_count, coalesce(events, 0) AS raw_event_count,
           (epoch_us(started) - epoch_us(newest)) / 3.6e9 AS data_age_hours,
           abs(daily_revenue - coalesce(raw_revenue, 0))::DECIMAL(28, 4) AS reconciliation_diff,
           100.0 * bots / events AS bot_percentage
    FROM runs
    LEFT JOIN (SELECT run_date, sum(revenue) AS revenue, count(*) AS purchases
               FROM credited WHERE purchase_date = run_date - 1 GROUP BY ALL) USING (run_date)
    LEFT JOIN (SELECT run_date, count(*) AS events, max(ts) AS newest, sum(revenue) AS raw_revenue,
                      count(*) FILTER (is_monitored_bot) AS bots
               FROM of_the_day GROUP BY ALL) USING (run_date)
), logged AS (
    SELECT runs.run_date, entry.* EXCLUDE (run_date)
    FROM runs JOIN (
        SELECT * FROM measured
        UNION ALL
        SELECT DATE '2000-01-01', monitor_date, daily_revenue, purchase_count, raw_event_count, data_age_hours,
               reconciliation_diff, bot_percentage
        FROM health_log
    ) AS entry ON entry.run_date <= runs.run_date
    QUALIFY entry.run_date = max(entry.run_date) OVER (PARTITION BY runs.run_date, monitor_date)
)
SELECT
    *,
    (SELECT coalesce(sum(stale), 0)::BIGINT FROM session_counts WHERE run_date = logged.run_date) AS stale_sessions,
    (SELECT count(*) FROM seen WHERE run_date = logged.run_date) AS staged_rows,
    (SELECT coalesce(sum(n - stale), 0)::BIGINT FROM session_counts WHERE run_date <= logged.run_date) AS session_rows,
    (SELECT count(*) FROM credited WHERE run_date = logged.run_date) AS attribution_rows
FROM logged
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY monitor_date DESC) <= 30
