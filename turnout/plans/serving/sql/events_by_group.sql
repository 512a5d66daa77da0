WITH asked AS (
    SELECT group_id, count(*) AS requests
    FROM lookup_requests WHERE route = 'events_by_group' GROUP BY group_id
)
SELECT group_id, requests, event_name, epoch_us(event_time) // 1000 AS event_time_ms,
       ${joined_topics} AS topics, group_name, city, country
FROM stored_group_events JOIN asked USING (group_id)
