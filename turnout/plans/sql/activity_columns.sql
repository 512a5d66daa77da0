nullif(event_id, '') AS event_id,
nullif(replace(group_name, '"', ''), '') AS group_name,
nullif(country, '') AS country,
nullif(state, '') AS state,
nullif(replace(list_aggregate(group_topics, 'string_agg', ', '), '"', ''), '') AS topics,
ingest_ms
