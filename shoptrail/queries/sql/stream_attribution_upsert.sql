SELECT * REPLACE (min(purchase_date) OVER same_id AS purchase_date)
FROM attribution_rebuild AS credited
WHERE transaction_id IS NOT NULL
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY 1 = row_number() OVER (same_id ORDER BY credited.purchase_date DESC, revenue DESC NULLS LAST)
