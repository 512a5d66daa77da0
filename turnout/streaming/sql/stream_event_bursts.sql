WITH moments AS (
    SELECT event_id, ingest_ms, count(*) AS n,
           ingest_ms - lag(ingest_ms) OVER (PARTITION BY event_id ORDER BY ingest_ms) AS pause
    FROM staged_activity
    WHERE event_id <> '' AND ingest_ms IS NOT NULL
    GROUP BY event_id, ingest_ms
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000) OVER (PARTITION BY event_id ORDER BY ingest_ms) AS burst
    FROM moments
)
SELECT event_id, min(ingest_ms) AS first_ms, max(ingest_ms) AS last_ms, sum(n)::BIGINT AS n
FROM numbered
GROUP BY event_id, burst
HAVING sum(n) >= 3 AND last_ms + 70 * 60000 < (SELECT max(ingest_ms) FROM moments)
