SELECT group_id, event_id, country, city, event_time_ms, event_name, group_name,
       ${joined_topics} AS topics
FROM (${archive_facts})
WHERE group_id IS NOT NULL AND event_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY group_id, event_id ORDER BY ingest_ts, log_partition, log_offset) = 1
