WITH faults AS (
    SELECT *,
           CASE WHEN NOT readable THEN 'unreadable' END AS no_record,
           CASE WHEN coalesce(country, '') = '' THEN 'missing_country' END AS no_country,
           CASE WHEN coalesce(city, '') = '' THEN 'missing_city' END AS no_city,
           CASE WHEN coalesce(event_id, '') = '' THEN 'missing_event_id' END AS no_event,
           CASE WHEN group_id IS NULL THEN 'missing_group_id' END AS no_group
    FROM (${log_facts})
)
SELECT log_partition, log_offset, table_name, reason, value
FROM faults, LATERAL (VALUES
    ('cities_by_country', coalesce(no_record, no_country, no_city)),
    ('events_by_id', coalesce(no_record, no_event)),
    ('groups_by_city', coalesce(no_record, no_city, no_group)),
    ('events_by_group', coalesce(no_record, no_group, no_event))
) AS verdicts(table_name, reason)
WHERE reason IS NOT NULL
