SELECT event_id, country, city, event_time_ms, event_name, group_name, ${joined_topics} AS topics
FROM (${first_rsvps})
