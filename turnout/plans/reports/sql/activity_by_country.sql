SELECT country, count(*) AS n
FROM (${clean_activity})
WHERE topics IS NOT NULL
  AND ingest_ms > ${report_end_ms} - 6 * 3600000 AND ingest_ms < ${report_end_ms}
GROUP BY country
