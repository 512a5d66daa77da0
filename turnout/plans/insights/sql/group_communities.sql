WITH nodes AS (SELECT DISTINCT group_id AS node FROM (${memberships})),
links AS MATERIALIZED (
    SELECT unnest([group_a, group_b]) AS a, unnest([group_b, group_a]) AS b
    FROM (${group_audience_overlap})
)
SELECT node AS group_id, component AS community_id, size AS community_size FROM (${least_reachable})
