-- The archive with its nested fields flattened.
SELECT
    log_partition, log_offset, ingest_ts,
    epoch_us(ingest_ts) // 1000 AS ingest_ms,
    rsvp_id, mtime, response, guests,
    member.member_id, venue.venue_id, venue.lat, venue.lon,
    event.event_id, event.event_name, event.time AS event_time_ms,
    host_group.group_id, host_group.group_name,
    host_group.group_country AS country,
    host_group.group_state AS state,
    host_group.group_city AS city,
    [topic.topic_name FOR topic IN host_group.group_topics] AS group_topics
FROM rsvps
