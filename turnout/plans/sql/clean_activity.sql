-- The staged activity with empty text as null.
SELECT
    nullif(event_id, '') AS event_id,
    nullif(group_name, '') AS group_name,
    nullif(country, '') AS country,
    nullif(state, '') AS state,
    nullif(topics, '') AS topics,
    ingest_ms
FROM staged_activity
