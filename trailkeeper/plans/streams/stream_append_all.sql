-- Every event with its cleaned SQL text.
WITH events AS (
    SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
    FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
)
SELECT * EXCLUDE (sql_text),
    regexp_replace(replace(sql_text, chr(0), '?'), 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g') AS sql_text
FROM events
