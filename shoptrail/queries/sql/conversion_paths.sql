WITH paths AS (
    SELECT transaction_id, string_agg(channel, ' > ' ORDER BY first_touch, channel) AS path
    FROM order_touchpoints
    WHERE channel <> 'direct'
    GROUP BY transaction_id
)
SELECT
    coalesce(path, 'direct') AS path,
    count(*) AS orders,
    count(*) / (SELECT count(*) FROM unique_orders) AS order_share,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
FROM unique_orders LEFT JOIN paths USING (transaction_id)
GROUP BY 1
