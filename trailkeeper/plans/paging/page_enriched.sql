-- Growing pages 1, 2 and 50 of the trail with its SQL text.
WITH events AS (
    SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
    FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
    FROM events e
)
SELECT page_no, ranked.*, rn - 100 * (page_no - 1) AS rnum
FROM ranked
JOIN (VALUES (1), (2), (50)) pages(page_no) ON rn > 100 * (page_no - 1) AND rn <= 100 * (2 * page_no - 1)
