WITH messages AS (
    SELECT 0 AS log_partition, line_id AS log_offset, received_ts AS ingest_ts, line_text AS value
    FROM feed_lines
)
${parsed_messages}
