WITH placed AS (
    SELECT nullif(country, '') AS country, nullif(state, '') AS state, nullif(city, '') AS city,
           nullif(event_id, '') AS event_id, group_id, member_id
    FROM (${archive_facts})
)
SELECT CASE grouping(country, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS area,
       country, state, city, count(*) AS n, count(DISTINCT event_id) AS event_count,
       count(DISTINCT group_id) AS group_count, count(DISTINCT member_id) AS member_count
FROM placed
GROUP BY ROLLUP (country, state, city)
