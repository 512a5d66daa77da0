SELECT country, ingest_ms, unnest(string_split(topics, ', ')) AS topic FROM (${clean_activity})
