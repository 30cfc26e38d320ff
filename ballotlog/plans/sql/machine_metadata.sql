WITH typed AS (
    SELECT filename, column4, CASE
            WHEN regexp_full_match(column0, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%d/%m/%Y %H:%M:%S')
            WHEN regexp_full_match(column0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(column0, '%Y-%m-%d %H:%M:%S')
        END AS ts,
        CASE
            WHEN lower(column4) LIKE lower('Zona Eleitoral%') THEN 1
            WHEN lower(column4) LIKE lower('Seção Eleitoral%') THEN 2
            WHEN lower(column4) LIKE lower('Município%') THEN 3
            WHEN lower(column4) LIKE lower('Local de Votação%') THEN 4
            WHEN lower(column4) LIKE lower('Turno da UE%') THEN 5
            WHEN lower(column4) LIKE lower('Identificação do Modelo de Urna%') THEN 6
        END AS rule_number
    FROM machine_logs
),
ranked AS (
    SELECT filename, rule_number,
        CASE WHEN instr(column4, ':') > 0 THEN trim(substr(column4, instr(column4, ':') + 1)) END AS value,
        ROW_NUMBER() OVER (PARTITION BY filename, rule_number ORDER BY ts IS NULL, ts, column4) AS pick
    FROM typed
    WHERE rule_number IS NOT NULL
),
meta AS (
    SELECT f.filename,
        MAX(CASE WHEN rule_number = 1 THEN value END) AS logged_zone,
        MAX(CASE WHEN rule_number = 2 THEN value END) AS logged_section,
        MAX(CASE WHEN rule_number = 3 THEN value END) AS logged_city,
        MAX(CASE WHEN rule_number = 4 THEN value END) AS logged_place,
        MAX(CASE WHEN rule_number = 5 THEN value END) AS logged_round,
        MAX(CASE WHEN rule_number = 6 THEN value END) AS logged_model
    FROM (SELECT DISTINCT filename FROM machine_logs) f
    LEFT JOIN ranked r ON r.filename = f.filename AND r.pick = 1
    GROUP BY f.filename
)
SELECT * FROM meta
