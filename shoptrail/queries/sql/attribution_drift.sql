WITH due AS (
    SELECT *
    FROM attribution_rebuild
    WHERE transaction_id IS NOT NULL AND purchase_date BETWEEN DATE '2025-02-23' AND DATE '2025-03-08'
    QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY purchase_date DESC, revenue DESC NULLS LAST)
)
SELECT DISTINCT
    transaction_id,
    CASE
        WHEN stored.purchase_date IS NULL THEN 'missing'
        WHEN due.purchase_date IS NULL THEN 'unsupported'
        ELSE 'outdated'
    END AS problem,
    stored.revenue AS stored_revenue,
    stored.first_click_channel AS stored_first_click_channel,
    stored.last_click_channel AS stored_last_click_channel,
    due.revenue AS due_revenue,
    due.first_click_channel AS due_first_click_channel,
    due.last_click_channel AS due_last_click_channel
FROM stored_attribution AS stored FULL JOIN due USING (transaction_id)
WHERE transaction_id IS NOT NULL
    AND coalesce(due.purchase_date, stored.purchase_date) BETWEEN DATE '2025-02-23' AND DATE '2025-03-08'
    AND (stored.revenue, stored.first_click_channel, stored.last_click_channel)
        IS DISTINCT FROM (due.revenue, due.first_click_channel, due.last_click_channel)
