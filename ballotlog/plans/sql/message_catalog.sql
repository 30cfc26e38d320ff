SELECT column4 AS event_description, CAST(COUNT(*) AS BIGINT) AS row_count,
    CAST(COUNT(DISTINCT filename) AS BIGINT) AS file_count,
    CASE
        WHEN (lower(column4) LIKE lower('Zona Eleitoral%') OR lower(column4) LIKE lower('Seção Eleitoral%') OR lower(column4) LIKE lower('Município%') OR lower(column4) LIKE lower('Local de Votação%') OR lower(column4) LIKE lower('Turno da UE%') OR lower(column4) LIKE lower('Identificação do Modelo de Urna%')) THEN 'metadata'
        WHEN (lower(column4) LIKE lower('Urna pronta para receber vot%')) THEN 'ready'
        WHEN (column4 = 'Aguardando digitação do identificador do eleitor' OR column4 = 'Identificador do eleitor digitado pelo mesário' OR column4 = 'Eleitor foi habilitado' OR lower(column4) LIKE lower('Voto confirmado par%') OR column4 = 'O voto do eleitor foi computado') THEN 'vote'
        WHEN (lower(column4) LIKE lower('%Digital%') OR lower(column4) LIKE lower('Tipo de habilitação do eleitor [biométrica]%') OR lower(column4) LIKE lower('Solicita digital%') OR column4 = 'Solicitação de dado pessoal do eleitor para habilitação manual') THEN 'biometric'
    END AS rule_group
FROM machine_logs
GROUP BY column4
