SELECT city, group_id, group_name
FROM (${archive_facts})
WHERE city <> '' AND group_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, group_id ORDER BY ingest_ts, log_partition, log_offset) = 1
