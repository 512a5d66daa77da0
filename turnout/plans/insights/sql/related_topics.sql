WITH listings AS (SELECT *, count(*) OVER (PARTITION BY topic) AS size FROM (${topic_listings}))
SELECT a.topic,
       row_number() OVER (PARTITION BY a.topic ORDER BY count(*) DESC, b.topic DESC) AS place,
       b.topic AS related_topic, count(*) AS shared_groups,
       count(*) * (SELECT count(DISTINCT group_id) FROM listings) / (a.size * b.size) AS lift
FROM listings AS a JOIN listings AS b ON a.group_id = b.group_id AND a.topic <> b.topic
GROUP BY a.topic, b.topic, a.size, b.size
QUALIFY place <= 5
