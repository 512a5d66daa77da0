WITH entries AS (
    SELECT file_id, folder, doc ->> '$.time_start' AS time_start, doc ->> '$.time_end' AS time_end,
           unnest(json_extract(doc, '$.statistics[*]')) AS entry
    FROM (${last_report_lines})
    WHERE file_id NOT IN (SELECT file_id FROM (${unreadable_report_files}))
),
figures AS MATERIALIZED (
    SELECT * EXCLUDE (entry), json_keys(entry)[1] AS entry_key,
           json_extract(entry, '$.*')[1] AS figure
    FROM entries
)
SELECT * EXCLUDE (figure), NULL::VARCHAR AS item, figure::BIGINT AS n
FROM figures WHERE folder = 'query1'
UNION ALL
SELECT * EXCLUDE (figure), unnest(json_extract_string(figure, '$[*]')), NULL
FROM figures WHERE folder = 'query2'
UNION ALL
SELECT * EXCLUDE (figure), json_keys(figure)[1], json_extract(figure, '$.*')[1]::BIGINT
FROM figures WHERE folder = 'query3'
