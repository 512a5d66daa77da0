WITH visits AS (
    SELECT DISTINCT member_id, epoch_ms(ingest_ms)::DATE AS day
    FROM (${archive_facts}) WHERE member_id IS NOT NULL
),
cohorts AS (
    SELECT member_id, min(day) AS cohort, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM visits GROUP BY member_id
)
SELECT cohort::VARCHAR AS cohort_date, day - cohort AS days_after, count(*) AS active_members,
       cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (member_id)
GROUP BY cohort, day, cohort_size
