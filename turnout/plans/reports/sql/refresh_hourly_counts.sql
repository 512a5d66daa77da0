SELECT ingest_ms // 3600000 * 3600000 AS hour_ms, nullif(country, '') AS country, count(*) AS n,
       count(*) FILTER (len([name FOR name IN group_topics IF name <> '']) > 0) AS with_topics
FROM (${log_facts})
WHERE readable
GROUP BY 1, 2
