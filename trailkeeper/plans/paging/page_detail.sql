-- Fixed pages 1, 2 and 50 of the trail. Ordering by the row `e` breaks ties by every column.
WITH numbered AS (
    SELECT *,
        row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rnum
    FROM unified_trail e
)
SELECT ((rnum - 1) // 100 + 1)::INTEGER AS page_no, *
FROM numbered
WHERE page_no IN (1, 2, 50)
