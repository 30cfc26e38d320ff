WITH sent AS (
    SELECT DISTINCT regexp_extract(filename, '([^/\\]*)[/\\][^/\\]*$', 1) || '/' || regexp_extract(filename, '([^/\\]*)$', 1) AS file_id FROM resent_logs
)
SELECT * FROM machine_logs
WHERE regexp_extract(filename, '([^/\\]*)[/\\][^/\\]*$', 1) || '/' || regexp_extract(filename, '([^/\\]*)$', 1) NOT IN (SELECT file_id FROM sent)
UNION ALL
SELECT * FROM resent_logs
