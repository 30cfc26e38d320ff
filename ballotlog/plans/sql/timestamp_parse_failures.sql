SELECT * FROM machine_logs
WHERE (CASE
        WHEN regexp_full_match(column0, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%d/%m/%Y %H:%M:%S')
        WHEN regexp_full_match(column0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%Y-%m-%d %H:%M:%S')
    END) IS NULL
