SELECT log_offset AS line_id, CASE WHEN readable THEN 'published' ELSE 'quarantined' END AS outcome,
       ingest_ms, value, rsvp_id, event_id, group_name
FROM (${feed_facts})
WHERE value <> ''
