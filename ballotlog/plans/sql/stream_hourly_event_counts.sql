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
SELECT uf, CAST(time_bucket(INTERVAL 1 HOUR, event_timestamp) AS TIMESTAMP) AS window_start,
    CAST(COUNT(*) AS BIGINT) AS event_count,
    CAST(SUM(CASE WHEN event_description = 'Aguardando digitação do identificador do eleitor' THEN 1 ELSE 0 END) AS BIGINT) AS start_count,
    CAST(SUM(CASE WHEN event_description = 'O voto do eleitor foi computado' THEN 1 ELSE 0 END) AS BIGINT) AS end_count
FROM typed
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
