WITH messages AS (
    SELECT DISTINCT log_partition, log_offset, country, ingest_ms // 3600000 * 3600000 AS hour_ms
    FROM (${archive_facts})
),
hours AS (SELECT country, hour_ms, count(*) AS n FROM messages WHERE country <> '' GROUP BY 1, 2)
SELECT h.country, h.hour_ms, h.n, coalesce(sum(earlier.n), 0) / 24 AS baseline
FROM hours AS h
LEFT JOIN hours AS earlier ON earlier.country = h.country
    AND earlier.hour_ms >= h.hour_ms - 86400000 AND earlier.hour_ms < h.hour_ms
WHERE h.hour_ms >= (SELECT min(hour_ms) FROM messages) + 86400000
GROUP BY h.country, h.hour_ms, h.n
HAVING h.n >= 5 AND 24 * h.n >= 3 * coalesce(sum(earlier.n), 0)
