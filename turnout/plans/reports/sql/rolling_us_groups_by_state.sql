SELECT window_end_ms, state, count(DISTINCT group_name) AS group_count,
       string_agg(DISTINCT group_name, '|' ORDER BY group_name) AS group_names
FROM (${activity_windows})
WHERE hours_before_end < 3 AND country = 'us' AND group_name IS NOT NULL
GROUP BY window_end_ms, state
