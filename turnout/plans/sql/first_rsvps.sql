-- Each event's first row in arrival order.
SELECT * FROM (${archive_facts})
WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, log_partition, log_offset) = 1
