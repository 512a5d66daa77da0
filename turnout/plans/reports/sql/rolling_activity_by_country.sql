SELECT window_end_ms, country, count(*) AS n
FROM (${activity_windows})
WHERE hours_before_end < 6
GROUP BY window_end_ms, country
