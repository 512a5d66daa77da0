-- Of the rows in `writes`, the first for each table and key.
SELECT * EXCLUDE (turn)
FROM writes
QUALIFY row_number() OVER (
    PARTITION BY table_name, group_id, event_id,
                 CASE WHEN event_id IS NULL THEN [country, city] END
    ORDER BY turn NULLS FIRST) = 1
