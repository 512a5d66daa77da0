WITH asked AS (
    SELECT text_arg AS event_id, count(*) AS requests
    FROM lookup_requests WHERE route = 'event_by_id' GROUP BY text_arg
)
SELECT event_id, requests, event_name, epoch_us(event_time) // 1000 AS event_time_ms,
       ${joined_topics} AS topics, group_name, city, country
FROM stored_events JOIN asked USING (event_id)
