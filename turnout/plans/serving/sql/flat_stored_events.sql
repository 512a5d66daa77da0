SELECT event_id, country, city, epoch_us(event_time) // 1000 AS event_time_ms,
       event_name, group_name, ${joined_topics} AS topics
FROM stored_events
