SELECT * FROM (VALUES
    (1, 'metadata', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Zona Eleitoral%'))),
    (2, 'metadata', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Seção Eleitoral%'))),
    (3, 'metadata', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Município%'))),
    (4, 'metadata', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Local de Votação%'))),
    (5, 'metadata', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Turno da UE%'))),
    (6, 'metadata', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Identificação do Modelo de Urna%'))),
    (7, 'ready', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Urna pronta para receber vot%'))),
    (8, 'vote', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE column4 = 'Aguardando digitação do identificador do eleitor')),
    (9, 'vote', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE column4 = 'Identificador do eleitor digitado pelo mesário')),
    (10, 'vote', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE column4 = 'Eleitor foi habilitado')),
    (11, 'vote', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Voto confirmado par%'))),
    (12, 'vote', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE column4 = 'O voto do eleitor foi computado')),
    (13, 'biometric', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('%Digital%'))),
    (14, 'biometric', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Tipo de habilitação do eleitor [biométrica]%'))),
    (15, 'biometric', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE lower(column4) LIKE lower('Solicita digital%'))),
    (16, 'biometric', (SELECT CAST(COUNT(*) AS BIGINT) FROM machine_logs WHERE column4 = 'Solicitação de dado pessoal do eleitor para habilitação manual'))
) AS t(rule_number, rule_group, match_count)
