SELECT event_id, country, state, ingest_ms, coalesce(name, country) AS country_name
FROM staged_activity LEFT JOIN country_names ON code = upper(country)
