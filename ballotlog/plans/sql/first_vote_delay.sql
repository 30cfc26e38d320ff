WITH bounds AS (
    SELECT uf, filename, event_date,
        MIN(CASE WHEN lower(event_description) LIKE lower('Urna pronta para receber vot%') THEN event_timestamp END) AS ready_at,
        MIN(CASE WHEN event_description = 'Aguardando digitação do identificador do eleitor' THEN event_timestamp END) AS first_start
    FROM isolated_events
    GROUP BY uf, filename, event_date
)
SELECT uf, filename, event_date, ready_at, first_start,
    (epoch_us(first_start) - epoch_us(ready_at)) / 1e6 AS delay_seconds
FROM bounds
WHERE ready_at IS NOT NULL AND first_start IS NOT NULL
