SELECT CAST(count(*) AS BIGINT) AS record_count FROM machine_logs
