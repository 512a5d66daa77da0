SELECT DISTINCT group_id, member_id
FROM (${archive_facts})
WHERE response = 'yes' AND group_id IS NOT NULL AND member_id IS NOT NULL
