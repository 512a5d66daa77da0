WITH answered AS (
    SELECT route, strftime(make_timestamp(epoch_us(requested_ts)), '%Y-%m-%d') AS request_date,
           CASE route
               WHEN 'all_countries' THEN (SELECT count(DISTINCT country) FROM stored_cities)
               WHEN 'all_cities_by_country'
                   THEN (SELECT count(*) FROM stored_cities WHERE country = text_arg)
               WHEN 'event_by_id' THEN (SELECT count(*) FROM stored_events WHERE event_id = text_arg)
               WHEN 'groups_by_city'
                   THEN (SELECT count(*) FROM stored_city_groups WHERE city = text_arg)
               WHEN 'events_by_group'
                   THEN (SELECT count(*) FROM stored_group_events AS e WHERE e.group_id = r.group_id)
           END AS size
    FROM lookup_requests AS r
)
SELECT route, request_date, count(*) AS requests, count(*) FILTER (size = 0) AS misses,
       misses / requests AS miss_rate, sum(size)::BIGINT AS rows_served, max(size) AS largest_answer
FROM answered
WHERE size IS NOT NULL
GROUP BY route, request_date
