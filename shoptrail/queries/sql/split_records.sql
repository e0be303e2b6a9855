-- Every archived record as a list of fields, beside the header of its file.
WITH split AS (
    SELECT
        *,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM extract_records
)
SELECT
    file_path,
    first(file_date) OVER file AS file_date,
    first(fields) OVER file AS header,
    fields,
    row_number() OVER file > 1 AND record_text <> '' AS is_data
FROM split
WINDOW file AS (PARTITION BY file_path ORDER BY record_no)
