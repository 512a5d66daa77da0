WITH activity AS (SELECT ${activity_columns} FROM (${feed_facts}) WHERE readable)
FROM (${report_entries})
