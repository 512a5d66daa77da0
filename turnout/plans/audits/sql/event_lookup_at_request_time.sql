WITH mentions AS (
    SELECT event_id, event_name, ingest_ts,
           row_number() OVER arrival AS turn, lead(ingest_ts) OVER arrival AS next_ts
    FROM (${log_facts})
    WHERE event_id <> ''
    WINDOW arrival AS (PARTITION BY event_id ORDER BY ingest_ts, log_partition, log_offset)
)
SELECT request_id,
       CASE WHEN kept.event_id IS NOT NULL THEN 'stored'
            WHEN known.event_id IS NOT NULL THEN 'arrived'
            WHEN opening.event_id IS NOT NULL THEN 'too_early'
            ELSE 'unknown' END AS status,
       CASE status WHEN 'stored' THEN kept.event_name WHEN 'arrived' THEN opening.event_name END
           AS served_name,
       CASE WHEN known.event_id IS NULL THEN served_name ELSE known.event_name END AS current_name
FROM lookup_requests
LEFT JOIN stored_events AS kept ON kept.event_id = text_arg
LEFT JOIN mentions AS opening ON opening.event_id = text_arg AND opening.turn = 1
LEFT JOIN mentions AS known ON known.event_id = text_arg AND known.ingest_ts <= requested_ts
    AND coalesce(known.next_ts, 'infinity') > requested_ts
WHERE route = 'event_by_id'
