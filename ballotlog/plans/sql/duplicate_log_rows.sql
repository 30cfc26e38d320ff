SELECT column0, column1, column2, column3, column4, column5, filename, CAST(COUNT(*) AS BIGINT) AS copies
FROM machine_logs
GROUP BY ALL
HAVING COUNT(*) > 1
