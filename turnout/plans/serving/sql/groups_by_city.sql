SELECT city, listed.group_id, group_name, count(*) AS requests
FROM stored_city_groups AS listed JOIN lookup_requests ON text_arg = city AND route = 'groups_by_city'
GROUP BY city, listed.group_id, group_name
