WITH typed AS (
    SELECT
        CASE
            WHEN regexp_full_match(column0, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%d/%m/%Y %H:%M:%S')
            WHEN regexp_full_match(column0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%Y-%m-%d %H:%M:%S')
        END AS event_timestamp,
        column1 AS event_type,
        column2 AS some_id,
        column3 AS event_system,
        column4 AS event_description,
        column5 AS event_id,
        replace(regexp_extract(filename, '([^/\\]*)$', 1), '_new.csv', '') AS log_name,
        replace(regexp_extract(filename, '([^/\\]*)[/\\][^/\\]*$', 1), '2_', '') AS uf
    FROM machine_logs
)
SELECT
    event_timestamp,
    CAST(event_timestamp AS DATE) AS event_date,
    event_type, some_id, event_system, event_description, event_id,
    log_name AS filename,
    substring(split_part(log_name, '-', 1), 2, 5) AS city_code,
    substring(split_part(log_name, '-', 1), 7, 4) AS zone_code,
    substring(split_part(log_name, '-', 1), 11, 4) AS section_code,
    uf
FROM typed
