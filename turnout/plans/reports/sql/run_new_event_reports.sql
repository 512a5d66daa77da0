WITH created AS (
    SELECT *, coalesce(nullif(country, ''), 'unknown') AS country_key
    FROM (${first_rsvps}) LEFT JOIN state_names ON code = state
    WHERE ingest_ms >= ${report_end_ms} - 6 * 3600000 AND ingest_ms < ${report_end_ms}
)
SELECT 'query1' AS report, '4:00' AS time_start, '10:00' AS time_end,
       country_key AS entry_key, NULL::VARCHAR AS item, count(*) AS n
FROM created GROUP BY country_key
UNION ALL
SELECT DISTINCT 'query2', '7:00', '10:00',
       coalesce(nullif(coalesce(name, state), ''), 'unknown'), group_name, NULL::BIGINT
FROM created
WHERE country = 'us' AND group_name IS NOT NULL AND ingest_ms >= ${report_end_ms} - 3 * 3600000
UNION ALL
SELECT 'query3', '4:00', '10:00', country_key, topic, count(*) AS n
FROM (SELECT country_key, unnest(group_topics) AS topic FROM created)
WHERE topic IS NOT NULL
GROUP BY country_key, topic
QUALIFY row_number() OVER (PARTITION BY country_key ORDER BY n DESC, topic DESC) = 1
