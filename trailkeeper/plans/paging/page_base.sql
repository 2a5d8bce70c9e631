-- Pages 1, 2 and 50 of the base store. Ordering by the row `e` breaks ties by every column.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp, e) AS rnum
    FROM (SELECT audit_type, os_username, event_timestamp, userhost, dbusername, action_name FROM unified_base) e
)
SELECT ((rnum - 1) // 100 + 1)::INTEGER AS page_no, *
FROM numbered
WHERE page_no IN (1, 2, 50)
