-- The whole trail with its SQL text, on pages of 100 rows.
WITH events AS (
    SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
    FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
    FROM events e
)
SELECT (rn - 1) // 100 + 1 AS page_no, *, (rn - 1) % 100 + 1 AS rnum
FROM ranked
