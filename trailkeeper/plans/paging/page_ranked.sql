-- Growing pages 1, 2, 3 and 50 of the trail.
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
    FROM unified_trail e
)
SELECT page_no, ranked.*, rn - 100 * (page_no - 1) AS rnum
FROM ranked
JOIN (VALUES (1), (2), (3), (50)) pages(page_no) ON rn > 100 * (page_no - 1) AND rn <= 100 * (2 * page_no - 1)
