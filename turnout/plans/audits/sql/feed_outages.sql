WITH messages AS (SELECT DISTINCT log_partition, log_offset, ingest_ms, mtime FROM (${archive_facts})),
outages AS (
    SELECT lag(ingest_ms) OVER (ORDER BY ingest_ms) AS start_ms, ingest_ms AS end_ms
    FROM messages
    QUALIFY end_ms - start_ms > 600000
)
SELECT start_ms, end_ms, count(*) FILTER (ingest_ms >= end_ms) AS backlog
FROM outages LEFT JOIN messages ON mtime > start_ms AND mtime < end_ms
GROUP BY start_ms, end_ms
