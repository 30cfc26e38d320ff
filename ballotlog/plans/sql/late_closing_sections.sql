SELECT uf, zone_code, section_code, filename,
    CAST(SUM(CASE WHEN event_date IN (DATE '2024-10-28', DATE '2024-11-30') THEN 1 ELSE 0 END) AS BIGINT) AS late_event_count,
    MAX(event_timestamp) AS last_event
FROM isolated_events
GROUP BY uf, zone_code, section_code, filename
HAVING SUM(CASE WHEN event_date IN (DATE '2024-10-28', DATE '2024-11-30') THEN 1 ELSE 0 END) > 0
