WITH facts AS (FROM (${log_facts}) WHERE ingest_ms >= epoch_ms(TIMESTAMP '2023-12-31')),
kept AS (
    SELECT 'cities_by_country' AS table_name, * FROM stored_cities
    UNION ALL BY NAME SELECT 'events_by_id' AS table_name, * FROM stored_events
    UNION ALL BY NAME SELECT 'groups_by_city' AS table_name, * FROM stored_city_groups
    UNION ALL BY NAME SELECT 'events_by_group' AS table_name, * FROM stored_group_events
),
writes AS (
    FROM (${offered_rows})
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_time, group_topics), epoch_us(event_time) // 1000 AS event_time_ms,
           ${joined_topics} AS topics
    FROM kept
)
${first_writes}
