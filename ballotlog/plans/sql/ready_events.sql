SELECT * FROM machine_logs
WHERE lower(column4) LIKE lower('Urna pronta para receber vot%')
