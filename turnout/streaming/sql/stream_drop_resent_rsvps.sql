SELECT log_partition, log_offset, ingest_ms, rsvp_id, mtime, response
FROM (${log_facts})
WHERE readable
QUALIFY rsvp_id IS NULL OR mtime IS NULL OR row_number() OVER (
    PARTITION BY rsvp_id, mtime, response ORDER BY ingest_ts, log_partition, log_offset) = 1
