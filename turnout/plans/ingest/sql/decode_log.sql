SELECT log_partition, log_offset, ingest_ms, rsvp_id, mtime, visibility, response, guests,
       member_id, member_name, venue_id, venue_lon, venue_lat, event_id, event_time_ms,
       group_id, group_name, state AS group_state, len(group_topics) AS topic_count
FROM (${log_facts})
WHERE readable
