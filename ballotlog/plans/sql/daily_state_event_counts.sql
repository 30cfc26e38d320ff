SELECT uf, event_date,
    CAST(COUNT(*) AS BIGINT) AS event_count,
    CAST(SUM(CASE WHEN (lower(event_description) LIKE lower('Zona Eleitoral%')
            OR lower(event_description) LIKE lower('Seção Eleitoral%')
            OR lower(event_description) LIKE lower('Município%')
            OR lower(event_description) LIKE lower('Local de Votação%')
            OR lower(event_description) LIKE lower('Turno da UE%')
            OR lower(event_description) LIKE lower('Identificação do Modelo de Urna%')) THEN 1 ELSE 0 END) AS BIGINT) AS metadata_count,
    CAST(SUM(CASE WHEN lower(event_description) LIKE lower('Urna pronta para receber vot%') THEN 1 ELSE 0 END) AS BIGINT) AS ready_count,
    CAST(SUM(CASE WHEN (event_description = 'Aguardando digitação do identificador do eleitor'
            OR event_description = 'Identificador do eleitor digitado pelo mesário'
            OR event_description = 'Eleitor foi habilitado'
            OR lower(event_description) LIKE lower('Voto confirmado par%')
            OR event_description = 'O voto do eleitor foi computado') THEN 1 ELSE 0 END) AS BIGINT) AS vote_count,
    CAST(SUM(CASE WHEN (lower(event_description) LIKE lower('%Digital%')
            OR lower(event_description) LIKE lower('Tipo de habilitação do eleitor [biométrica]%')
            OR lower(event_description) LIKE lower('Solicita digital%')
            OR event_description = 'Solicitação de dado pessoal do eleitor para habilitação manual') THEN 1 ELSE 0 END) AS BIGINT) AS biometric_count
FROM isolated_events
GROUP BY uf, event_date
