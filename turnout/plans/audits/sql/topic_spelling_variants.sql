WITH spellings AS (
    SELECT spelling AS topic, ${loose_spelling} AS loose, count(*) AS mentions
    FROM (SELECT unnest(group_topics) AS spelling FROM (${archive_facts}))
    GROUP BY spelling
)
SELECT topic, mentions,
       first(topic) OVER (PARTITION BY loose ORDER BY mentions DESC, topic DESC) AS usual_topic,
       (sum(mentions) OVER (PARTITION BY loose))::BIGINT AS joint_mentions
FROM spellings
WHERE loose IS NOT NULL
QUALIFY joint_mentions > mentions
