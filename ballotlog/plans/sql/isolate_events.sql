WITH typed AS (
    SELECT
        CASE
            WHEN regexp_full_match(column0, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%d/%m/%Y %H:%M:%S')
            WHEN regexp_full_match(column0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%Y-%m-%d %H:%M:%S')
        END AS event_timestamp,
        column1 AS event_type,
        column2 AS some_id,
        column3 AS event_system,
        column4 AS event_description,
        column5 AS event_id,
        replace(regexp_extract(filename, '([^/\\]*)$', 1), '_new.csv', '') AS log_name,
        replace(regexp_extract(filename, '([^/\\]*)[/\\][^/\\]*$', 1), '2_', '') AS uf
    FROM machine_logs
    WHERE (
        lower(column4) LIKE lower('Zona Eleitoral%')
        OR lower(column4) LIKE lower('Seção Eleitoral%')
        OR lower(column4) LIKE lower('Município%')
        OR lower(column4) LIKE lower('Local de Votação%')
        OR lower(column4) LIKE lower('Turno da UE%')
        OR lower(column4) LIKE lower('Identificação do Modelo de Urna%')
        OR lower(column4) LIKE lower('Urna pronta para receber vot%')
        OR column4 = 'Aguardando digitação do identificador do eleitor'
        OR column4 = 'Identificador do eleitor digitado pelo mesário'
        OR column4 = 'Eleitor foi habilitado'
        OR lower(column4) LIKE lower('Voto confirmado par%')
        OR column4 = 'O voto do eleitor foi computado'
        OR lower(column4) LIKE lower('%Digital%')
        OR lower(column4) LIKE lower('Tipo de habilitação do eleitor [biométrica]%')
        OR lower(column4) LIKE lower('Solicita digital%')
        OR column4 = 'Solicitação de dado pessoal do eleitor para habilitação manual'
    )
),
enriched AS (
    SELECT
    event_timestamp,
    CAST(event_timestamp AS DATE) AS event_date,
    event_type, some_id, event_system, event_description, event_id,
    log_name AS filename,
    substring(split_part(log_name, '-', 1), 2, 5) AS city_code,
    substring(split_part(log_name, '-', 1), 7, 4) AS zone_code,
    substring(split_part(log_name, '-', 1), 11, 4) AS section_code,
    uf
    FROM typed
)
SELECT * FROM enriched
WHERE event_date IN (DATE '2024-10-27', DATE '2024-11-29', DATE '2024-10-28', DATE '2024-11-30')
