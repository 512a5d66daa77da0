WITH steps AS (
    SELECT event_id, row_number() OVER in_order AS turn, mtime AS seen_ms,
           lag(event_time_ms) OVER in_order AS old_time_ms, event_time_ms AS new_time_ms
    FROM (${archive_facts})
    WHERE event_id <> '' AND mtime IS NOT NULL AND event_time_ms IS NOT NULL
    WINDOW in_order AS (PARTITION BY event_id ORDER BY mtime, ingest_ts, log_partition, log_offset)
)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY turn) AS change_no,
       seen_ms, old_time_ms, new_time_ms
FROM steps
WHERE old_time_ms <> new_time_ms
