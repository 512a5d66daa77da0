SELECT country, topic, n
FROM (${rolling_top_topic_by_country})
WHERE window_end_ms = ${report_end_ms}
