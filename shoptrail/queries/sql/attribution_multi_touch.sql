WITH touches AS (
    SELECT transaction_id, coalesce(revenue, 0)::DOUBLE AS revenue, ts, coalesce(channel, 'direct') AS channel,
        pow(0.5, (epoch_us(order_ts) - epoch_us(coalesce(ts, order_ts))) / 86400e6) AS weight
    FROM unique_orders
    LEFT JOIN (SELECT DISTINCT transaction_id, ts, channel FROM order_touches WHERE channel <> 'direct')
        USING (transaction_id)
), placed AS (
    SELECT *, count(*) OVER whole AS n, sum(weight) OVER whole AS weights,
        row_number() OVER (whole ORDER BY ts, channel) AS place
    FROM touches
    WINDOW whole AS (PARTITION BY transaction_id)
)
SELECT
    channel,
    count(DISTINCT transaction_id) AS orders,
    sum(revenue / n) AS linear_revenue,
    sum(revenue * weight / weights) AS decay_revenue,
    sum(CASE WHEN n <= 2 THEN revenue / n WHEN place IN (1, n) THEN revenue * 0.4 ELSE revenue * 0.2 / (n - 2) END)
        AS position_revenue
FROM placed
GROUP BY channel
