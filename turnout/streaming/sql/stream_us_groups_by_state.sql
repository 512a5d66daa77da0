FROM (${rolling_us_groups_by_state})
WHERE window_end_ms + 3600000 <= (
    SELECT max(ingest_ms) FROM staged_activity
    WHERE topics <> '' AND country = 'us' AND group_name <> ''
)
