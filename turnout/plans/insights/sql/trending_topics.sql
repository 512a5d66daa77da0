WITH aged AS (SELECT *, (${report_end_ms} - ingest_ms) / 3600000 AS hours FROM (${topic_mentions})),
counts AS (
    SELECT country, topic,
           count(*) FILTER (hours > 0 AND hours < 6) AS n,
           count(*) FILTER (hours > 6 AND hours < 12) AS n_before
    FROM aged GROUP BY country, topic
)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY n - n_before DESC, topic DESC) AS place,
       topic, n, n_before, n - n_before AS rise
FROM counts
WHERE n > n_before
QUALIFY place <= 5
