SELECT * FROM machine_logs
WHERE lower(column4) LIKE lower('Zona Eleitoral%')
   OR lower(column4) LIKE lower('Seção Eleitoral%')
   OR lower(column4) LIKE lower('Município%')
   OR lower(column4) LIKE lower('Local de Votação%')
   OR lower(column4) LIKE lower('Turno da UE%')
   OR lower(column4) LIKE lower('Identificação do Modelo de Urna%')
