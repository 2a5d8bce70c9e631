-- An overview of fixed pages 1, 2 and 50 of the trail.
WITH numbered AS (
    SELECT *,
        row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rnum
    FROM unified_trail e
)
SELECT ((rnum - 1) // 100 + 1)::INTEGER AS page_no,
    audit_type, os_username, sessionid, userhost, event_timestamp, action_name, rnum
FROM numbered
WHERE page_no IN (1, 2, 50)
