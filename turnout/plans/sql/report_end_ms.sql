epoch_ms(TIMESTAMP '2024-01-01 10:00:00')
