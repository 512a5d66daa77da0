SELECT ${activity_columns}
FROM (${log_facts})
WHERE readable
