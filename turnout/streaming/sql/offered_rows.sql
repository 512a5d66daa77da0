-- What each row of `facts` offers to each of the four serving tables, with its turn.
WITH offers AS (
    SELECT *, ${joined_topics} AS topics,
           row_number() OVER (ORDER BY ingest_ts, log_partition, log_offset) AS turn
    FROM facts
)
SELECT 'events_by_group' AS table_name, country, city, group_id, event_id,
       event_time_ms, event_name, group_name, topics, turn
FROM offers WHERE group_id IS NOT NULL AND event_id <> ''
UNION ALL BY NAME
SELECT 'events_by_id' AS table_name, country, city, event_id,
       event_time_ms, event_name, group_name, topics, turn
FROM offers WHERE event_id <> ''
UNION ALL BY NAME
SELECT 'groups_by_city' AS table_name, city, group_id, group_name, turn
FROM offers WHERE city <> '' AND group_id IS NOT NULL
UNION ALL BY NAME
SELECT 'cities_by_country' AS table_name, country, city, turn
FROM offers WHERE country <> '' AND city <> ''
