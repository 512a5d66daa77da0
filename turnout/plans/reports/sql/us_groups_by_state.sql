SELECT state, group_count, group_names
FROM (${rolling_us_groups_by_state})
WHERE window_end_ms = ${report_end_ms}
