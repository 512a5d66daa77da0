WITH RECURSIVE firsts AS MATERIALIZED (
    FROM (${archive_facts}) WHERE member_id IS NOT NULL AND group_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, group_id ORDER BY ingest_ts, log_partition, log_offset) = 1
),
steps AS (
    SELECT group_id, lead(group_id) OVER (
        PARTITION BY member_id ORDER BY ingest_ts, log_partition, log_offset) AS target
    FROM firsts
),
edges AS MATERIALIZED (
    SELECT group_id, target, count(*) / sum(count(*)) OVER (PARTITION BY group_id) AS share
    FROM steps WHERE target IS NOT NULL GROUP BY group_id, target
),
scores(step, group_id, score) AS (
    SELECT 0, group_id, 1 / count(*) OVER () FROM firsts GROUP BY group_id
    UNION ALL
    SELECT step + 1, group_id,
           (0.15 + 0.85 * sum(CASE WHEN sender IS NULL THEN score ELSE 0 END) OVER ())
               / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (SELECT DISTINCT group_id AS sender FROM edges) ON sender = group_id
    LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM scores JOIN edges USING (group_id) GROUP BY target
    ) ON target = group_id
    WHERE step < 20
)
SELECT group_id, score FROM scores WHERE step = 20
