WITH typed AS (
    SELECT filename, CASE
            WHEN regexp_full_match(column0, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%d/%m/%Y %H:%M:%S')
            WHEN regexp_full_match(column0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%Y-%m-%d %H:%M:%S')
        END AS ts FROM machine_logs
)
SELECT filename, replace(regexp_extract(filename, '([^/\\]*)[/\\][^/\\]*$', 1), '2_', '') AS uf, CAST(COUNT(*) AS BIGINT) AS row_count,
    CAST(SUM(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_timestamp_count,
    MIN(ts) AS first_event, MAX(ts) AS last_event
FROM typed
GROUP BY filename
