SELECT column4 AS event_description, CAST(COUNT(*) AS BIGINT) AS row_count
FROM machine_logs
WHERE column4 IS NOT NULL
GROUP BY column4
ORDER BY row_count DESC, event_description
LIMIT 20
