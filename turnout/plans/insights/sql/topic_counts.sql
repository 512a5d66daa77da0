SELECT country, topic, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (${topic_mentions})
GROUP BY country, topic
