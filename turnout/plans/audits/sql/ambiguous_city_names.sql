SELECT city, lower(country) AS country, count(DISTINCT group_id) AS group_count,
       count(*) OVER (PARTITION BY city) AS country_count
FROM (${archive_facts})
WHERE city <> '' AND country <> ''
GROUP BY 1, 2
QUALIFY country_count > 1
