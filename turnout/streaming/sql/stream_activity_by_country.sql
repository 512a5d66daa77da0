FROM (${rolling_activity_by_country})
WHERE window_end_ms + 3600000 <= (SELECT max(ingest_ms) FROM staged_activity WHERE topics <> '')
