-- The attribution table after the upserts of each range of days that ends on 2025-03-08.
WITH batch AS (
    SELECT *
    FROM (SELECT unnest([DATE '2025-02-23', DATE '2025-03-08']) AS first_day, * FROM attribution_rebuild)
    WHERE purchase_date BETWEEN first_day AND DATE '2025-03-08'
), latest AS (
    SELECT * REPLACE (min(purchase_date) OVER same_id AS purchase_date), purchase_date + 1 AS last_updated_date
    FROM batch
    WHERE transaction_id IS NOT NULL
    WINDOW same_id AS (PARTITION BY first_day, transaction_id)
    QUALIFY 1 = row_number() OVER (same_id ORDER BY batch.purchase_date DESC, revenue DESC NULLS LAST)
), stored AS (
    SELECT unnest([DATE '2025-02-23', DATE '2025-03-08']) AS first_day, * FROM stored_attribution
)
SELECT *
FROM stored ANTI JOIN latest USING (first_day, transaction_id)
WHERE transaction_id IS NOT NULL OR purchase_date NOT BETWEEN first_day AND DATE '2025-03-08'
UNION ALL
SELECT latest.* REPLACE (coalesce(stored.purchase_date, latest.purchase_date) AS purchase_date)
FROM latest LEFT JOIN stored USING (first_day, transaction_id)
UNION ALL
SELECT *, purchase_date + 1 FROM batch WHERE transaction_id IS NULL
