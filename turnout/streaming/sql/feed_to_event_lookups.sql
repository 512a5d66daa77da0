WITH asked AS (
    SELECT text_arg AS event_id, count(*) AS requests
    FROM lookup_requests WHERE route = 'event_by_id' GROUP BY text_arg
)
SELECT event_id, requests, event_name, event_time_ms, ${joined_topics} AS topics,
       group_name, city, country
FROM (${feed_facts}) JOIN asked USING (event_id)
WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, log_offset) = 1
