WITH steps AS (
    SELECT log_partition, log_offset,
           log_offset - lag(log_offset) OVER in_order AS step,
           ingest_ts < lag(ingest_ts) OVER in_order AS fell
    FROM rsvps
    WINDOW in_order AS (PARTITION BY log_partition ORDER BY log_offset)
)
SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(DISTINCT log_offset) AS messages,
       count(*) FILTER (step = 0) AS repeats,
       count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing,
       count(*) FILTER (fell) AS backward
FROM steps
GROUP BY log_partition
