-- Each file's last non-empty line, or its last line if all are empty.
SELECT *, CASE WHEN regexp_matches(line_text, '^\s*\{') THEN try_cast(line_text AS JSON) END AS doc
FROM report_lines
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_text <> '' DESC, line_no DESC) = 1
