WITH all_listings AS (${topic_listings}),
total AS (SELECT count(DISTINCT group_id) AS groups_in_all FROM all_listings),
listings AS (
    FROM all_listings, total
    QUALIFY 500 * count(*) OVER (PARTITION BY topic) >= greatest(groups_in_all, 1500)
),
pairs AS (
    SELECT a.group_id, [a.topic, b.topic] AS topics
    FROM listings AS a JOIN listings AS b ON a.group_id = b.group_id AND a.topic < b.topic
),
triples AS (
    SELECT group_id, list_append(topics, topic) AS topics
    FROM pairs JOIN listings USING (group_id) WHERE topic > pairs.topics[2]
),
quadruples AS (
    SELECT group_id, list_append(topics, topic) AS topics
    FROM triples JOIN listings USING (group_id) WHERE topic > triples.topics[3]
)
SELECT topics[1] AS topic_1, topics[2] AS topic_2, topics[3] AS topic_3, topics[4] AS topic_4,
       count(*) AS group_count, count(*) / groups_in_all AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples), total
GROUP BY topics, groups_in_all
HAVING count(*) >= 3 AND 500 * count(*) >= groups_in_all
