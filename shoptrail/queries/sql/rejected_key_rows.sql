SELECT
    * EXCLUDE (place, equals_first),
    CASE WHEN pkey IS NULL THEN 'null_key' WHEN equals_first THEN 'repeat' ELSE 'conflict' END AS reason
FROM key_arrivals
WHERE pkey IS NULL OR place > 1
