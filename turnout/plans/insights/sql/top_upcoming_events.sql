WITH known AS (
    FROM (${archive_facts})
    WHERE ingest_ms < epoch_ms(TIMESTAMP '2024-01-01 11:30:00') AND event_id <> ''
),
described AS (
    FROM known QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ${latest_first}) = 1
),
standing AS (
    FROM known WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, member_id ORDER BY ${latest_first}) = 1
),
attendance AS (
    SELECT event_id, count(*) AS going FROM standing WHERE response = 'yes' GROUP BY event_id
)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY going DESC, event_time_ms, event_id) AS place,
       event_id, event_name, event_time_ms, going
FROM described JOIN attendance USING (event_id)
WHERE city <> '' AND event_time_ms > epoch_ms(TIMESTAMP '2024-01-01 11:30:00')
QUALIFY place <= 3
