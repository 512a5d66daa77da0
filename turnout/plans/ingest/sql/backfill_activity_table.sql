SELECT ${activity_columns}, strftime(epoch_ms(ingest_ms), '%Y-%m-%d') AS ingest_date
FROM (${archive_facts})
