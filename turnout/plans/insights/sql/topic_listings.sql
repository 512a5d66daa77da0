-- Each group with each distinct, non-empty topic of its last row.
SELECT DISTINCT group_id, topic
FROM (
    FROM (${archive_facts}) WHERE group_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_id ORDER BY ingest_ts DESC, log_partition DESC, log_offset DESC) = 1
), unnest(group_topics) AS names(topic)
WHERE topic <> ''
