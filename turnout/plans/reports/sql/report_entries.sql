-- The entries of the three stored reports over the rows of `activity`.
WITH counted AS (
    SELECT * REPLACE (coalesce(country, 'unknown') AS country, coalesce(state, 'unknown') AS state)
    FROM activity
    WHERE topics IS NOT NULL
      AND ingest_ms > ${report_end_ms} - 6 * 3600000 AND ingest_ms < ${report_end_ms}
)
SELECT 'query1' AS report, country AS entry_key, NULL::VARCHAR AS item, count(*) AS n
FROM counted GROUP BY country
UNION ALL
SELECT DISTINCT 'query2', state, group_name, NULL::BIGINT
FROM counted
WHERE country = 'us' AND group_name IS NOT NULL AND ingest_ms > ${report_end_ms} - 3 * 3600000
UNION ALL
SELECT 'query3', country, topic, count(*) AS n
FROM (SELECT country, unnest(string_split(topics, ', ')) AS topic FROM counted)
GROUP BY country, topic
QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, topic DESC) = 1
