WITH earlier AS (${flat_stored_events}),
latest AS (
    SELECT event_id, country, city, event_time_ms, event_name, group_name,
           ${joined_topics} AS topics
    FROM (${archive_facts})
    WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ${latest_first}) = 1
),
changed AS (FROM latest EXCEPT FROM earlier)
SELECT event_id,
       CASE WHEN event_id IN (SELECT event_id FROM earlier) THEN 'updated' ELSE 'inserted' END
           AS action,
       * EXCLUDE (event_id)
FROM changed
UNION ALL
SELECT event_id, 'unchanged', * EXCLUDE (event_id) FROM earlier ANTI JOIN changed USING (event_id)
