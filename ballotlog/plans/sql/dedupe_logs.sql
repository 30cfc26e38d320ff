SELECT DISTINCT * FROM machine_logs
