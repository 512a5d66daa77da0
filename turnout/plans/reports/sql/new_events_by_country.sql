SELECT country, count(*) AS n
FROM (${first_rsvps})
WHERE ingest_ms >= ${report_end_ms} - 6 * 3600000 AND ingest_ms < ${report_end_ms}
GROUP BY country
