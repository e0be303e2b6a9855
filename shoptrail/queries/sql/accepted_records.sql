-- The data records that fit their header, aligned by column name.
WITH cleaned AS (
    SELECT *, [if(f IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None'), NULL, f) FOR f IN fields] AS cells
    FROM split_records
    WHERE is_data AND len(fields) <= len(header)
)
SELECT
    file_path,
    file_date,
    cells[list_position(header, 'client_id')] AS client_id,
    cells[list_position(header, 'page_url')] AS page_url,
    cells[list_position(header, 'referrer')] AS referrer,
    cells[list_position(header, 'timestamp')] AS ts_text,
    cells[list_position(header, 'event_name')] AS event_name,
    cells[list_position(header, 'event_data')] AS event_data,
    cells[list_position(header, 'user_agent')] AS user_agent,
    cells[list_position(header, 'clientId')] AS clientid
FROM cleaned
