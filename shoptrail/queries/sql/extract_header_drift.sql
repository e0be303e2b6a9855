WITH files AS (
    SELECT
        file_path, file_date, header,
        count(*) FILTER (is_data) AS records,
        count(*) FILTER (is_data AND len(fields) < len(header)) AS short_records,
        count(*) FILTER (is_data AND len(fields) > len(header)) AS long_records,
        lag(header) OVER (PARTITION BY regexp_extract(file_path, '.*/') ORDER BY file_date, file_path) AS former
    FROM split_records
    GROUP BY file_path, file_date, header
)
SELECT
    file_path,
    file_date,
    if(former IS NULL, NULL, array_to_string(list_sort(list_distinct([n FOR n IN header IF n NOT IN former])), ','))
        AS added_columns,
    if(former IS NULL, NULL, array_to_string(list_sort(list_distinct([n FOR n IN former IF n NOT IN header])), ','))
        AS dropped_columns,
    [n FOR n IN header IF n IN former] <> [n FOR n IN former IF n IN header] AS reordered,
    records, short_records, long_records
FROM files
