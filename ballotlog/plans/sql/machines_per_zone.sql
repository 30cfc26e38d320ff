SELECT uf, zone_code, event_date,
    CAST(COUNT(DISTINCT filename) AS BIGINT) AS machine_count,
    CAST(COUNT(*) AS BIGINT) AS event_count
FROM isolated_events
GROUP BY uf, zone_code, event_date
