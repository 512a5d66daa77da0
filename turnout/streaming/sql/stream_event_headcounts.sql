WITH standing AS (
    FROM (${archive_facts})
    WHERE event_id <> '' AND member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, member_id ORDER BY ${latest_first}) = 1
)
SELECT event_id,
       count(*) FILTER (response = 'yes') AS going,
       count(*) FILTER (response = 'no') AS declined,
       count(*) - going - declined AS other_answers,
       going + coalesce(sum(guests) FILTER (response = 'yes' AND guests > 0), 0)::BIGINT AS headcount
FROM standing
GROUP BY event_id
