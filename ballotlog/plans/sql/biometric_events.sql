SELECT * FROM machine_logs
WHERE lower(column4) LIKE lower('%Digital%')
   OR lower(column4) LIKE lower('Tipo de habilitação do eleitor [biométrica]%')
   OR lower(column4) LIKE lower('Solicita digital%')
   OR column4 = 'Solicitação de dado pessoal do eleitor para habilitação manual'
