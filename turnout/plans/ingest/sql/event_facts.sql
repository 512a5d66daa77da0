SELECT log_partition, log_offset, ingest_ms, event_id, event_name, event_time_ms,
       group_id, group_name, country, state, city,
       ${joined_topics} AS topics,
       len(group_topics) AS topic_count
FROM (${archive_facts})
