-- The fields of each row of `messages`. A value of the wrong JSON type is null.
SELECT
    * EXCLUDE (texts, numbers),
    doc IS NOT NULL AS readable,
    epoch_us(ingest_ts) // 1000 AS ingest_ms,
    texts[1] AS visibility, texts[2] AS response, texts[3] AS member_name,
    texts[4] AS event_id, texts[5] AS event_name, texts[6] AS group_name,
    texts[7] AS country, texts[8] AS state, texts[9] AS city,
    numbers[1] AS rsvp_id, numbers[2] AS mtime, try_cast(numbers[3] AS INT) AS guests,
    numbers[4] AS member_id, numbers[5] AS venue_id, numbers[6] AS event_time_ms,
    numbers[7] AS group_id,
    try_cast((doc -> '$.venue.lon')::VARCHAR AS DOUBLE) AS venue_lon,
    try_cast((doc -> '$.venue.lat')::VARCHAR AS DOUBLE) AS venue_lat,
    CASE WHEN json_type(doc, '$.group.group_topics') = 'ARRAY' THEN
        [json_extract_string(topic, '$.topic_name')
            FOR topic IN json_extract(doc, '$.group.group_topics[*]')]
    END AS group_topics
FROM (
    SELECT
        *,
        [CASE WHEN json_type(field) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
              THEN json_extract_string(field, '$') END
            FOR field IN json_extract(doc, [
                '$.visibility', '$.response', '$.member.member_name',
                '$.event.event_id', '$.event.event_name', '$.group.group_name',
                '$.group.group_country', '$.group.group_state', '$.group.group_city'])] AS texts,
        [CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT') THEN try_cast(field AS BIGINT) END
            FOR field IN json_extract(doc, [
                '$.rsvp_id', '$.mtime', '$.guests', '$.member.member_id', '$.venue.venue_id',
                '$.event.time', '$.group.group_id'])] AS numbers
    FROM (
        SELECT *, CASE WHEN regexp_matches(value, '^\s*\{') THEN try_cast(value AS JSON) END AS doc
        FROM messages
    )
)
