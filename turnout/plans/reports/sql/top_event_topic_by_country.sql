SELECT country, topic, count(*) AS n
FROM (SELECT country, ingest_ms, unnest(group_topics) AS topic FROM (${first_rsvps}))
WHERE ingest_ms >= ${report_end_ms} - 6 * 3600000 AND ingest_ms < ${report_end_ms}
  AND topic IS NOT NULL
GROUP BY country, topic
QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, topic DESC) = 1
