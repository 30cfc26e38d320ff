SELECT uf, filename, event_date,
    MIN(CASE WHEN lower(event_description) LIKE lower('Urna pronta para receber vot%') THEN event_timestamp END) AS ready_at,
    MIN(CASE WHEN event_description = 'Aguardando digitação do identificador do eleitor' THEN event_timestamp END) AS first_start,
    MAX(CASE WHEN event_description = 'O voto do eleitor foi computado' THEN event_timestamp END) AS last_end,
    CAST(COUNT(*) AS BIGINT) AS event_count
FROM isolated_events
GROUP BY uf, filename, event_date
