-- The whole ranked trail with cleaned SQL text.
WITH events AS (
    SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
    FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
    FROM events e
)
SELECT * EXCLUDE (sql_text, rn),
    regexp_replace(replace(sql_text, chr(0), '?'), 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g') AS sql_text,
    rn AS rnum, rn
FROM ranked
