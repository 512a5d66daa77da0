SELECT window_end_ms, country, topic, count(*) AS n
FROM (SELECT *, unnest(string_split(topics, ', ')) AS topic FROM (${activity_windows}))
WHERE hours_before_end < 6
GROUP BY window_end_ms, country, topic
QUALIFY row_number() OVER (PARTITION BY window_end_ms, country ORDER BY n DESC, topic DESC) = 1
