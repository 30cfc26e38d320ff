SELECT * FROM machine_logs
WHERE column4 = 'Aguardando digitação do identificador do eleitor'
   OR column4 = 'Identificador do eleitor digitado pelo mesário'
   OR column4 = 'Eleitor foi habilitado'
   OR lower(column4) LIKE lower('Voto confirmado par%')
   OR column4 = 'O voto do eleitor foi computado'
