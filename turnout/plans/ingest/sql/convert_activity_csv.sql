SELECT *, strftime(epoch_ms(ingest_ms), '%Y-%m-%d') AS ingest_date
FROM (${clean_activity})
WHERE ingest_ms IS NOT NULL
