SELECT * EXCLUDE (first_day) FROM upserted_attribution WHERE first_day = DATE '2025-02-23'
