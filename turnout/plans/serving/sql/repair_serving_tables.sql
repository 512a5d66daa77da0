WITH new_cities AS (
    SELECT country, city FROM (FROM stored_events UNION ALL BY NAME FROM stored_group_events)
    WHERE country <> '' AND city <> ''
    EXCEPT SELECT country, city FROM stored_cities
),
new_events AS (
    SELECT * EXCLUDE (group_id) FROM stored_group_events ANTI JOIN stored_events USING (event_id)
    WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY group_id) = 1
),
new_groups AS (
    SELECT city, group_id, group_name
    FROM stored_group_events ANTI JOIN stored_city_groups USING (city, group_id)
    WHERE city <> ''
    QUALIFY row_number() OVER (PARTITION BY city, group_id ORDER BY event_id) = 1
),
only_groups AS (
    SELECT city, group_name, min(group_id) AS group_id
    FROM (FROM stored_city_groups UNION ALL BY NAME FROM new_groups)
    GROUP BY city, group_name HAVING count(DISTINCT group_id) = 1
),
new_group_events AS (
    SELECT DISTINCT * FROM stored_events ANTI JOIN stored_group_events USING (event_id)
    LEFT JOIN only_groups USING (city, group_name)
    WHERE event_id <> ''
)
SELECT table_name, table_name <> 'events_by_group' OR group_id IS NOT NULL AS inserted,
       country, city, group_id, event_id, epoch_us(event_time) // 1000 AS event_time_ms,
       event_name, group_name, ${joined_topics} AS topics
FROM (
    SELECT 'cities_by_country' AS table_name, * FROM new_cities
    UNION ALL BY NAME SELECT 'events_by_id' AS table_name, * FROM new_events
    UNION ALL BY NAME SELECT 'groups_by_city' AS table_name, * FROM new_groups
    UNION ALL BY NAME SELECT 'events_by_group' AS table_name, * FROM new_group_events
)
