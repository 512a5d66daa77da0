WITH judged AS (
    SELECT *,
           CASE WHEN epoch_us(ingest_ts) / 1000
                     IN (${report_end_ms} - 6 * 3600000, ${report_end_ms}) THEN 'on_bound'
                WHEN replace(list_aggregate(group_topics, 'string_agg', ', '), '"', '') <> ''
                     THEN 'reported'
                ELSE 'no_topics' END AS fate
    FROM (${archive_facts})
    WHERE epoch_us(ingest_ts) / 1000 BETWEEN ${report_end_ms} - 6 * 3600000 AND ${report_end_ms}
)
SELECT nullif(country, '') AS country, count(*) AS total,
       count(*) FILTER (fate = 'on_bound') AS on_bound,
       count(*) FILTER (fate = 'no_topics') AS no_topics,
       count(*) FILTER (fate = 'reported') AS reported,
       count(*) FILTER (fate = 'reported' AND response = 'no') AS declines,
       count(DISTINCT rsvp_id) FILTER (fate = 'reported') AS distinct_rsvps,
       count(DISTINCT event_id) FILTER (fate = 'reported' AND event_id <> '') AS distinct_events
FROM judged
GROUP BY 1
