WITH starts AS (
    SELECT group_id, group_name, city, lower(country) AS country, mtime,
           row_number() OVER in_order AS turn
    FROM (${archive_facts})
    WHERE mtime IS NOT NULL AND group_id IS NOT NULL
      AND group_name <> '' AND city <> '' AND country <> ''
    WINDOW in_order AS (PARTITION BY group_id ORDER BY mtime, ingest_ts, log_partition, log_offset)
    QUALIFY [group_name, city, lower(country)]
        IS DISTINCT FROM lag([group_name, city, lower(country)]) OVER in_order
)
SELECT group_id, row_number() OVER in_order AS version, group_name, city, country,
       mtime AS valid_from_ms, lead(mtime) OVER in_order AS valid_to_ms
FROM starts
WINDOW in_order AS (PARTITION BY group_id ORDER BY turn)
