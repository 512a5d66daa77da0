SELECT event_id, ingest_ms AS first_seen_ms, event_name, group_id, city, country,
       coalesce(name, country) AS country_name
FROM (${log_facts}) LEFT JOIN country_names ON code = upper(country)
WHERE event_id <> '' AND event_id NOT IN (SELECT event_id FROM stored_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, log_partition, log_offset) = 1
