WITH taken AS (SELECT ingest_ms, doc FROM (${log_facts}) WHERE readable),
outer_fields AS (
    SELECT ingest_ms, unnest(json_keys(doc)) AS path, unnest(json_extract(doc, '$.*')) AS field
    FROM taken
),
fields AS (
    FROM outer_fields
    UNION ALL
    SELECT ingest_ms, path || '.' || unnest(json_keys(field)), unnest(json_extract(field, '$.*'))
    FROM outer_fields WHERE json_type(field) = 'OBJECT'
)
SELECT path,
       CASE WHEN json_type(field) = 'VARCHAR' THEN 'string'
            WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(field), 'null')) END AS json_type,
       count(*) AS records,
       count(*) / (SELECT count(*) FROM taken) AS share,
       min(ingest_ms) AS first_seen_ms
FROM fields
GROUP BY 1, 2
