WITH shapes(folder, entry) AS (VALUES
    ('query1', '\{s:0\}'), ('query2', '\{s:\[(s,?)*\]\}'), ('query3', '\{s:\{s:0\}\}')
),
files AS (
    SELECT *, regexp_replace(regexp_replace(
        (doc -> '$.statistics')::VARCHAR, '"([^"\\]|\\.)*"', 's', 'g'), '-?\d+', '0', 'g') AS shape
    FROM (${last_report_lines}) LEFT JOIN shapes USING (folder)
)
SELECT file_id, folder,
       CASE WHEN line_text = '' THEN 'empty'
            WHEN entry IS NULL THEN 'unknown_folder'
            WHEN doc IS NULL THEN 'malformed'
            ELSE 'wrong_shape' END AS reason
FROM files
WHERE regexp_full_match(shape, '\[(' || entry || ',?)*\]') IS NOT TRUE
