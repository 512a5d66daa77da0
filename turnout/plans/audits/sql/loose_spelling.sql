nullif(lower(regexp_replace(spelling, '[\s\v"'']', '', 'g')), '')
