SELECT 'not_in_events_by_group' AS problem, event_id, NULL::BIGINT AS group_id
FROM stored_events ANTI JOIN stored_group_events USING (event_id)
UNION ALL
SELECT 'city_not_listed', event_id, NULL
FROM stored_events ANTI JOIN stored_cities USING (country, city)
WHERE country <> '' AND city <> ''
UNION ALL
SELECT 'not_in_events_by_id', event_id, group_id
FROM stored_group_events ANTI JOIN stored_events USING (event_id)
UNION ALL
SELECT 'details_differ', event_id, group_id
FROM stored_group_events AS g JOIN stored_events AS e USING (event_id)
WHERE (g.country, g.city, g.event_time, g.event_name, g.group_name, g.group_topics)
    IS DISTINCT FROM (e.country, e.city, e.event_time, e.event_name, e.group_name, e.group_topics)
UNION ALL
SELECT 'group_not_listed', event_id, group_id
FROM stored_group_events ANTI JOIN stored_city_groups USING (city, group_id)
WHERE city <> ''
