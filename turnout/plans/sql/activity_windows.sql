-- Each activity row with topics, once for each of the next six whole hours.
SELECT *, (ingest_ms // 3600000 + ahead) * 3600000 AS window_end_ms,
       (window_end_ms - ingest_ms) / 3600000 AS hours_before_end
FROM (${clean_activity}), range(1, 7) AS hours(ahead)
WHERE topics IS NOT NULL AND ingest_ms IS NOT NULL
