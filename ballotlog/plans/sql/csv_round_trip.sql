SELECT * FROM isolated_events
