SELECT state, name AS state_name, count(DISTINCT group_name) AS group_count,
       string_agg(DISTINCT group_name, '|' ORDER BY group_name) AS group_names
FROM (${first_rsvps}) LEFT JOIN state_names ON code = state
WHERE ingest_ms >= ${report_end_ms} - 3 * 3600000 AND ingest_ms < ${report_end_ms}
  AND country = 'us' AND group_name IS NOT NULL
GROUP BY state, name
