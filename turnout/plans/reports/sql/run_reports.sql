WITH activity AS (${clean_activity})
SELECT report, CASE report WHEN 'query2' THEN '7:00' ELSE '4:00' END AS time_start,
       '10:00' AS time_end, entry_key, item, n
FROM (${report_entries})
