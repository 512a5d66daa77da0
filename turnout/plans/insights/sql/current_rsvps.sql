SELECT rsvp_id, member_id, event_id, group_id, response, guests, mtime,
       count(DISTINCT mtime) OVER same AS versions,
       count(*) FILTER (response = 'yes') OVER same > 0
           AND count(*) FILTER (response = 'no') OVER same > 0 AS changed_mind
FROM (${archive_facts})
WHERE rsvp_id IS NOT NULL
WINDOW same AS (PARTITION BY rsvp_id)
QUALIFY row_number() OVER (PARTITION BY rsvp_id ORDER BY ${latest_first}) = 1
